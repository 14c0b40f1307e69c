-- Every customer at every age up to the last month with a sale; revenue is null in months without one.
WITH months AS (SELECT customer_id, month_start, sum(revenue) AS revenue FROM ${customer_sale_lines} GROUP BY ALL),
ages AS (
    SELECT customer_id, cohort_month, unnest(range(datediff('month', cohort_month, last_month) + 1))::INT AS age
    FROM (SELECT customer_id, min(month_start) AS cohort_month, max(max(month_start)) OVER () AS last_month
          FROM months GROUP BY customer_id)
)
SELECT ages.customer_id, cohort_month, age AS month_number, revenue
FROM ages LEFT JOIN months ON months.customer_id = ages.customer_id AND month_start = cohort_month + to_months(age)

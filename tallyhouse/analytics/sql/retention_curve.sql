SELECT month_number, count(DISTINCT cohort_month) AS cohorts, count(*) AS eligible_customers,
       count(revenue) AS active_customers, count(revenue) / count(*) AS retention
FROM ${customer_ages}
GROUP BY ALL

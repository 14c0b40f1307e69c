WITH customers AS (SELECT list(DISTINCT month_start) AS months FROM ${customer_sale_lines} GROUP BY customer_id),
calendar AS (
    SELECT unnest(generate_series(min(list_min(months)), max(list_max(months)), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM customers
), states AS (
    SELECT month_start, month_start IN months AS is_active, month_start = list_min(months) AS is_new,
           (month_start - INTERVAL 1 MONTH)::DATE IN months AS was_active
    FROM calendar JOIN customers ON list_min(months) <= month_start
)
SELECT month_start, count(*) FILTER (is_active) AS active, count(*) FILTER (is_new) AS acquired,
       count(*) FILTER (is_active AND was_active) AS retained,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS reactivated,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed
FROM states
GROUP BY ALL

-- Cohort retention for a relation named purchases with customer and month_start.
WITH ages AS (
    SELECT cohort_month, datediff('month', cohort_month, unnest(months))::INT AS month_number
    FROM (SELECT min(month_start) AS cohort_month, list(DISTINCT month_start) AS months
          FROM purchases GROUP BY customer)
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM ages WHERE month_number = 0 GROUP BY ALL)
SELECT cohort_month, month_number, count(*) AS active_customers, cohort_size,
       ((2000 * count(*) + cohort_size) // (2 * cohort_size) * 0.1)::DECIMAL(4, 1) AS retention_pct
FROM ages JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month_number, cohort_size

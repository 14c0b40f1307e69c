WITH ages AS ${customer_ages}
SELECT customer_id IN (SELECT customer_id FROM ages WHERE month_number = 1 AND revenue IS NOT NULL) AS returned_early,
       month_number, count(DISTINCT cohort_month) AS cohorts, count(*) AS eligible_customers,
       count(revenue) AS active_customers, count(revenue) / count(*) AS retention
FROM ages
WHERE month_number > 1
GROUP BY 1, 2

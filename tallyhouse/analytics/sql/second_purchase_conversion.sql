SELECT cohort_month, count(*) AS customers, count(gap) AS returned, count(*) FILTER (gap <= 7) AS within_7,
       count(*) FILTER (gap <= 30) AS within_30, count(*) FILTER (gap <= 90) AS within_90,
       list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2]::INT AS median_days
FROM (SELECT date_trunc('month', days[1])::DATE AS cohort_month, days[2] - days[1] AS gap
      FROM (SELECT list_sort(list(DISTINCT invoice_date)) AS days FROM ${customer_sale_lines} GROUP BY customer_id))
GROUP BY cohort_month

SELECT 'mom_growth' AS export_name, row_number() OVER (ORDER BY year_month) AS row_no, year_month AS label,
       revenue AS amount
FROM ${legacy_monthly_growth}
UNION ALL
SELECT 'rfm_segmentation', row_number() OVER (ORDER BY total_revenue DESC, segment), segment, total_revenue
FROM ${legacy_rfm_segments}
UNION ALL
SELECT 'cohort_retention', row_number() OVER (ORDER BY cohort_month, month_number),
       cohort_month || '/' || month_number, retention_pct
FROM ${legacy_cohort_retention}
UNION ALL
SELECT 'top_products', place, stock_code, total_revenue
FROM ${top_products}

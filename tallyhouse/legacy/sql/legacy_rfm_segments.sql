SELECT segment, count(*) AS customers, sum(monetary) AS total_revenue
FROM ${segmented_pairs}
GROUP BY ALL

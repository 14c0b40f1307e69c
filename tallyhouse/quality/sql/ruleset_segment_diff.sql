WITH legacy AS (
    SELECT md5(customer_id) AS customer_key, first(segment ORDER BY monetary DESC, segment) AS segment,
           count(*) AS countries
    FROM ${segmented_pairs}
    GROUP BY customer_id
)
SELECT coalesce(legacy.segment, 'None') AS legacy_segment, coalesce(latest.segment, 'None') AS current_segment,
       count(*) AS customers, count(*) FILTER (countries > 1) AS split_customers,
       coalesce(sum(monetary), 0) AS current_revenue
FROM legacy FULL JOIN ${mart_rfm} AS latest USING (customer_key)
GROUP BY ALL

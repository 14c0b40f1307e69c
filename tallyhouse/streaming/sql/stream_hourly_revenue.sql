SELECT date_trunc('hour', invoice_ts) AS hour_start, count(*) FILTER (NOT late) AS on_time_lines,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(revenue) FILTER (NOT late AND transaction_type IN ('SALE', 'SHIPPING', 'CANCELLATION')), 0)
           AS net_revenue
FROM (SELECT *, sent_at > invoice_ts + INTERVAL 72 HOURS AS late FROM ${feed_messages} WHERE revision = 1)
GROUP BY ALL

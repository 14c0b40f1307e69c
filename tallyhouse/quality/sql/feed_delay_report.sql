SELECT strftime(sent_at, '%Y-%m') AS year_month, count(*) AS messages,
       count(*) FILTER (sent_at < invoice_ts) AS sent_early,
       count(*) FILTER (sent_at > invoice_ts + INTERVAL 1 HOUR) AS over_1h,
       count(*) FILTER (sent_at > invoice_ts + INTERVAL 24 HOURS) AS over_24h,
       count(*) FILTER (sent_at > invoice_ts + INTERVAL 72 HOURS) AS over_72h,
       min(epoch_us(sent_at) - epoch_us(invoice_ts)) / 3.6e9 AS least_hours,
       max(epoch_us(sent_at) - epoch_us(invoice_ts)) / 3.6e9 AS most_hours
FROM ${feed_messages}
WHERE revision = 1
GROUP BY ALL

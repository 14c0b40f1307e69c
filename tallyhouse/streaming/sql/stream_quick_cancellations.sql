WITH on_time AS (FROM ${feed_messages} WHERE revision = 1 AND sent_at <= invoice_ts + INTERVAL 72 HOURS)
SELECT back.message_id AS cancel_message_id, sale.message_id AS sale_message_id, customer_id, stock_code,
       (epoch_us(back.invoice_ts) - epoch_us(sale.invoice_ts)) // 60000000 AS minutes_between
FROM on_time AS back JOIN on_time AS sale USING (customer_id, stock_code)
WHERE back.transaction_type = 'CANCELLATION' AND sale.transaction_type = 'SALE'
  AND back.invoice_ts BETWEEN sale.invoice_ts AND sale.invoice_ts + INTERVAL 336 HOURS

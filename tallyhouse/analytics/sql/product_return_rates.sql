SELECT stock_code,
       coalesce(sum(quantity) FILTER (transaction_type = 'SALE'), 0)::BIGINT AS sold_units,
       -coalesce(sum(quantity) FILTER (transaction_type = 'CANCELLATION'), 0)::BIGINT AS returned_units,
       coalesce(sum(revenue) FILTER (transaction_type = 'SALE'), 0) AS sold_revenue,
       -coalesce(sum(revenue) FILTER (transaction_type = 'CANCELLATION'), 0) AS returned_revenue,
       returned_revenue::DOUBLE / nullif(sold_revenue, 0) AS return_rate
FROM ${stage_invoice_lines}
WHERE transaction_type IN ('SALE', 'CANCELLATION') AND upper(stock_code) NOT IN ${non_product_codes}
GROUP BY stock_code

WITH months AS (
    SELECT if(invoice_date < '2010-12-01', 1, 2) AS trading_year, strftime(invoice_date, '%Y-%m') AS year_month,
           monthname(invoice_date) AS month_name, sum(revenue) AS revenue
    FROM ${sale_lines}
    WHERE invoice_date BETWEEN '2009-12-01' AND '2011-11-30'
    GROUP BY ALL
)
SELECT *, 12 * revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY trading_year), 0) AS seasonal_index,
       (row_number() OVER (PARTITION BY trading_year ORDER BY revenue DESC, year_month))::INT AS place
FROM months

SELECT stock_code, count(*) AS variants, sum(uses)::BIGINT AS line_count,
       first(description ORDER BY uses DESC, description) AS top_description, max(uses) AS top_lines,
       first(description ORDER BY last_used DESC, description) AS latest_description
FROM (SELECT stock_code, description, count(*) AS uses, max(invoice_ts) AS last_used
      FROM ${stage_invoice_lines}
      WHERE stock_code IS NOT NULL AND description NOT IN ('', 'nan', 'None')
      GROUP BY ALL)
GROUP BY ALL
HAVING variants > 1

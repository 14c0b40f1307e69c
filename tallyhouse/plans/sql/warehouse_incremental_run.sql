WITH merged AS (
    FROM invoice_lines WHERE invoice NOT IN (SELECT invoice FROM invoice_feed)
    UNION ALL BY NAME
    SELECT * EXCLUDE (message_id, sent_at, revision) FROM (SELECT DISTINCT * FROM invoice_feed)
    QUALIFY revision = max(revision) OVER (PARTITION BY invoice)
), copies AS (
    SELECT model, count(*) FILTER (NOT later) AS earlier_rows, count(*) FILTER (later) AS later_rows,
           sum(amount) FILTER (later) AS amount
    FROM (SELECT *, false AS later FROM ${warehouse_rows}
          UNION ALL (WITH invoice_lines AS (FROM merged) SELECT *, true FROM ${warehouse_rows}))
    GROUP BY model, content
)
SELECT model, coalesce(sum(earlier_rows), 0)::BIGINT AS rows_before,
       sum(greatest(later_rows - earlier_rows, 0))::BIGINT AS rows_added,
       sum(greatest(earlier_rows - later_rows, 0))::BIGINT AS rows_removed,
       coalesce(sum(later_rows), 0)::BIGINT AS rows_after, sum(amount) AS revenue_total
FROM ${warehouse_table_names} LEFT JOIN copies USING (model)
GROUP BY model

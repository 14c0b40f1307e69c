-- Each message of the feed once, staged by the current rules.
WITH source_lines AS (SELECT DISTINCT * FROM invoice_feed)
FROM ${staged_source}

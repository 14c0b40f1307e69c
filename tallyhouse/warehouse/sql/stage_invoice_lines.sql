WITH source_lines AS (FROM invoice_lines)
FROM ${staged_source}

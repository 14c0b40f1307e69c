-- The row without an invoice only makes sure that every limit is listed.
WITH cleaned AS (FROM ${legacy_clean_lines} UNION ALL BY NAME SELECT NULL AS invoice_no)
SELECT split_part(name, ':', 1) AS rule, split_part(name, ':', 2) AS column_name,
       count(invoice_no) FILTER (broken) AS violations, violations = 0 AS passed
FROM (SELECT invoice_no, unnest(map_keys(breaches)) AS name, unnest(map_values(breaches)) AS broken
      FROM ${lines_with_breaches})
GROUP BY name

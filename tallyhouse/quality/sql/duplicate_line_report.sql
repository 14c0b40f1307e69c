SELECT * EXCLUDE (source_sheet), count(*) AS copies, count(DISTINCT source_sheet) AS sheets
FROM ${raw_lines}
GROUP BY ALL
HAVING copies > 1

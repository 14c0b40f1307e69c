WITH sheets AS ${land_raw_sheets},
shared AS (
    SELECT * EXCLUDE (source_sheet) FROM sheets WHERE source_sheet = 'Year 2009-2010'
    INTERSECT ALL
    SELECT * EXCLUDE (source_sheet) FROM sheets WHERE source_sheet = 'Year 2010-2011'
), counts AS (
    SELECT invoice, count(*) FILTER (source_sheet = 'Year 2009-2010') AS first_lines,
           count(*) FILTER (source_sheet = 'Year 2010-2011') AS second_lines,
           (SELECT count(*) FROM shared WHERE shared.invoice = sheets.invoice) AS shared_lines
    FROM sheets GROUP BY invoice
)
SELECT *, shared_lines = first_lines AND shared_lines = second_lines AS identical
FROM counts
WHERE first_lines > 0 AND second_lines > 0

-- The sheets' clean lines that break no limit of the star.
WITH source_lines AS ${land_raw_sheets}, cleaned AS ${legacy_clean_source}
SELECT * EXCLUDE (breaches)
FROM ${lines_with_breaches}
WHERE NOT list_bool_or(map_values(breaches))

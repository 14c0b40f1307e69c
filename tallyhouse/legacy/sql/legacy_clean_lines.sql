WITH source_lines AS ${raw_lines}
FROM ${legacy_clean_source}

WITH clean AS ${legacy_clean_lines}
FROM ${numbered_customers}

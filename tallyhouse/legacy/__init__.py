"""Integer-keyed star schema built with the legacy rules: deduplicate lines and key customers by id and country."""

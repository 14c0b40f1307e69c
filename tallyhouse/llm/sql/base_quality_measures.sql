WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
),
windows AS (
    SELECT doc_id, place,
        CASE WHEN place + 4 <= n_words THEN string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) END AS phrase
    FROM words
),
judged AS (
    SELECT doc_id, place, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS repeated FROM windows
),
covered AS (
    SELECT doc_id FROM judged QUALIFY bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING)
),
repeats AS (SELECT doc_id, count(*) AS covered_words FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered_words, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)

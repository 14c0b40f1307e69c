-- Each data line's values as text, and the first reason to reject it.
WITH split AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(?s)(("([^"]|"")*"|[^",][^,]*|),)*') THEN
               list_transform(
                   regexp_extract_all(line_text || ',', '(?s)("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                   lambda f: nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))
           END AS fields
    FROM export_lines
), headers AS (
    SELECT file_name, list_transform(fields, lambda f: replace(lower(trim(f)), ' ', '_')) AS names
    FROM split WHERE line_no = 1
), texts AS (
    SELECT file_name, line_no, len(fields) AS field_count, len(names) AS width,
           fields[list_position(names, 'invoice')] AS invoice,
           fields[list_position(names, 'stockcode')] AS stockcode,
           fields[list_position(names, 'description')] AS description,
           fields[list_position(names, 'quantity')] AS quantity,
           fields[list_position(names, 'invoicedate')] AS invoicedate,
           fields[list_position(names, 'price')] AS price,
           fields[list_position(names, 'customer_id')] AS customer_id,
           fields[list_position(names, 'country')] AS country
    FROM split LEFT JOIN headers USING (file_name) WHERE line_no > 1
)
SELECT *, CASE
    WHEN width IS NULL THEN 'no readable header'
    WHEN field_count IS NULL THEN 'unpaired quote'
    WHEN field_count != width THEN 'wrong number of fields'
    WHEN invoice IS NULL THEN 'missing invoice'
    WHEN invoicedate IS NULL THEN 'missing invoicedate'
    WHEN NOT regexp_full_match(quantity, '-?[0-9]{1,18}') THEN 'malformed quantity'
    WHEN strftime(try_cast(invoicedate AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS DISTINCT FROM invoicedate
        THEN 'malformed invoicedate'
    WHEN NOT regexp_full_match(price, '-?[0-9]{1,18}(\.[0-9]+)?') THEN 'malformed price'
    WHEN NOT regexp_full_match(customer_id, '-?[0-9]{1,18}(\.[0-9]+)?') THEN 'malformed customer_id'
END AS reason
FROM texts

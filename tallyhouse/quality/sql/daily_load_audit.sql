WITH counted AS (
    SELECT invoicedate::DATE AS full_date, count(*) AS line_count,
           count(DISTINCT (invoice, stockcode, description, quantity, invoicedate, price, customer_id, country))
               AS distinct_lines
    FROM ${raw_lines}
    WHERE full_date BETWEEN '2009-12-01' AND '2011-12-31'
    GROUP BY ALL
), days AS (
    SELECT full_date, coalesce(line_count, 0) AS line_count, coalesce(distinct_lines, 0) AS distinct_lines
    FROM ${dim_date} LEFT JOIN counted USING (full_date)
    WHERE full_date BETWEEN (SELECT min(full_date) FROM counted) AND (SELECT max(full_date) FROM counted)
), closures AS (
    SELECT strftime(full_date, '%m-%d') FROM days GROUP BY 1 HAVING count(*) > 1 AND sum(line_count) = 0
), compared AS (
    SELECT days.*, median(others.distinct_lines) AS usual_lines
    FROM days LEFT JOIN days AS others ON abs(others.full_date - days.full_date) IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *, CASE WHEN strftime(full_date, '%m-%d') IN (FROM closures) THEN 'closed'
               WHEN line_count = 0 AND usual_lines > 0 THEN 'missing'
               WHEN line_count > 0 AND 3 * (line_count - distinct_lines) >= line_count THEN 'doubled'
               WHEN 4 * distinct_lines < usual_lines THEN 'low'
               WHEN distinct_lines > 4 * usual_lines THEN 'high' END AS finding
FROM compared

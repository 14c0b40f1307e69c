SELECT file_name, reason, count(*) AS line_count, min(line_no) AS first_line_no,
       count(*) / any_value(file_lines) AS share_of_file
FROM (SELECT *, count(*) OVER (PARTITION BY file_name) AS file_lines FROM ${judged_csv_lines})
WHERE reason IS NOT NULL
GROUP BY file_name, reason

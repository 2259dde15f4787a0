WITH lines AS (
    SELECT *,
        max(line_no) FILTER (
            NOT starts_with(line_text, chr(9)) AND NOT starts_with(line_text, 'Caused by: ')
        ) OVER (PARTITION BY file_id ORDER BY line_no) AS first_line_no
    FROM app_log
)
SELECT file_id, first_line_no AS line_no, count(*) AS line_count,
    string_agg(line_text, chr(10) ORDER BY lines.line_no) AS record_text,
    arg_max(substr(line_text, 12), lines.line_no)
        FILTER (starts_with(line_text, 'Caused by: ')) AS root_cause
FROM lines
WHERE first_line_no IS NOT NULL
GROUP BY file_id, first_line_no
HAVING contains(arg_min(line_text, lines.line_no), 'SEVERE: ')

WITH lines AS (
    SELECT file_id, line_no, line_text,
        contains(line_text, 'WARNING: Risk for customer') AS is_match
    FROM app_log
)
SELECT * FROM lines
WHERE EXISTS (
    FROM lines AS hit
    WHERE hit.is_match AND hit.file_id = lines.file_id AND abs(hit.line_no - lines.line_no) <= 2
)

WITH files AS (
    SELECT file_id, make_timestamp(epoch_us(min(landed_at))) AS landed_at, count(*) AS line_count,
        string_agg(line_no || ' ' || line_text, chr(10) ORDER BY line_no) AS content
    FROM app_log
    GROUP BY file_id
)
SELECT file_id, landed_at, line_count,
    first(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original_file_id
FROM files
QUALIFY file_id <> original_file_id

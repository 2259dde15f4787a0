WITH steps AS (
    SELECT *,
        msg_offset - lag(msg_offset) OVER (
            PARTITION BY source_table, msg_partition ORDER BY msg_offset) - 1 AS skipped,
        count(*) OVER (PARTITION BY source_table) AS table_rows
    FROM (
        SELECT 'risk_topic' AS source_table, * FROM risk_topic
        UNION ALL
        SELECT 'change_topic', * FROM change_topic
    )
)
SELECT source_table, msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (skipped > 0) AS gaps, count(*) FILTER (msg_value IS NULL) AS null_values,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) / max(table_rows) AS load_share
FROM steps
GROUP BY source_table, msg_partition

WITH stored AS (
    SELECT stored_table, msg_ts, nullif(translate(
        trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS person
    FROM (
        SELECT 'parse_risk' AS stored_table, customer AS name, msg_ts FROM risk_records
        UNION ALL SELECT 'log_risk', customer, NULL FROM log_records WHERE is_marked
        UNION ALL SELECT 'cdc_birthyear', email, msg_ts FROM profiles
        UNION ALL SELECT 'customer_export', email, NULL FROM customer_export
    )
), judged AS (
    SELECT *, person IS NULL
        OR coalesce(max(msg_ts) OVER (PARTITION BY person) >= '2024-04-01', false) AS stays
    FROM stored
)
SELECT stored_table, count(stays) AS rows_before, count(*) FILTER (NOT stays) AS rows_erased,
    count(*) FILTER (stays) AS rows_after,
    count(DISTINCT person) FILTER (NOT stays) AS persons_erased,
    count(DISTINCT person) FILTER (stays) AS persons_after
FROM (SELECT unnest(['parse_risk', 'log_risk', 'cdc_birthyear', 'customer_export']) AS stored_table)
LEFT JOIN judged USING (stored_table)
GROUP BY stored_table

SELECT source_table, msg_ts AS silent_from,
    lead(msg_ts) OVER (PARTITION BY source_table ORDER BY msg_ts) AS silent_until,
    (epoch_us(silent_until) - epoch_us(silent_from)) // 1000 AS silent_ms
FROM (
    SELECT 'risk_topic' AS source_table, msg_ts FROM risk_messages
    UNION ALL
    SELECT 'change_topic', msg_ts FROM change_messages
)
QUALIFY silent_until > silent_from + INTERVAL 120 MINUTE

WITH fields AS (
    SELECT 'risk' AS layer, unnest(json_keys(body)) AS field_name, msg_ts FROM risk_messages
    UNION ALL
    SELECT 'envelope', unnest(json_keys(body)), msg_ts FROM envelopes
    UNION ALL
    SELECT 'payload', unnest(json_keys(payload_body)), msg_ts FROM envelopes
)
SELECT layer, field_name, count(*) AS messages, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
    CASE layer
        WHEN 'risk' THEN field_name IN ('customer', 'score', 'riskDate')
        WHEN 'payload' THEN field_name IN ('email', 'birthDay')
        ELSE field_name IN (
            'key', 'value', 'expiredType', 'expiredValue', 'existType', 'ch', 'incr', 'zSetEntries')
    END AS declared
FROM fields
GROUP BY layer, field_name

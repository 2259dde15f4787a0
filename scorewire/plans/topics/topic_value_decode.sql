SELECT source_table, msg_partition, msg_offset, msg_text AS value,
    encode(msg_text) = msg_value AS valid_utf8
FROM (
    SELECT 'risk_topic' AS source_table, * FROM risk_messages
    UNION ALL BY NAME
    SELECT 'change_topic' AS source_table, * FROM change_messages
)

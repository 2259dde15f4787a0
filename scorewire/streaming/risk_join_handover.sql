WITH risk_taken AS (
    SELECT msg_partition, max(msg_offset) AS last_offset FROM risk_messages
    WHERE msg_ts < '2024-04-15' GROUP BY ALL
), change_taken AS (
    SELECT msg_partition, max(msg_offset) AS last_offset FROM change_messages
    WHERE msg_ts < '2024-04-15' GROUP BY ALL
)
SELECT risk.msg_partition AS risk_partition, risk.msg_offset AS risk_offset,
    saved.msg_partition AS profile_partition, saved.msg_offset AS profile_offset, customer AS key,
    json_merge_patch('{}', json_object(
        'customer', customer, 'score', score, 'email', email, 'birthYear', "birthYear"
    ))::VARCHAR AS value,
    if(risk.msg_offset <= risk_taken.last_offset AND saved.msg_offset <= change_taken.last_offset,
        'backfill', 'live') AS phase
FROM risk_records risk
JOIN profiles saved ON customer = email
LEFT JOIN risk_taken ON risk_taken.msg_partition = risk.msg_partition
LEFT JOIN change_taken ON change_taken.msg_partition = saved.msg_partition

SELECT sent.msg_partition, sent.msg_offset, customer, score, "birthYear", saved.msg_ts AS profile_ts
FROM risk_records AS sent
LEFT JOIN profiles AS saved ON customer = email AND saved.msg_ts <= sent.msg_ts
WHERE customer IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sent.msg_partition, sent.msg_offset
    ORDER BY saved.msg_ts DESC, saved.msg_partition DESC, saved.msg_offset DESC) = 1

SELECT msg_partition, msg_offset, customer, score, "riskDate",
    count(*) OVER (PARTITION BY msg_value) AS copies
FROM risk_records
WHERE msg_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY msg_ts, msg_partition, msg_offset) = 1

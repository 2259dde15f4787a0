SELECT msg_partition, msg_offset,
    CASE WHEN msg_value IS NULL THEN 'no_value'
        WHEN body IS NULL THEN 'malformed'
        WHEN coalesce(sent.customer, '') = '' THEN 'no_customer'
        WHEN score_value IS NULL THEN 'bad_score'
        WHEN sent.risk_time IS NULL THEN 'bad_time'
        ELSE 'valid' END AS outcome,
    readings.customer, readings.score, readings.risk_time
FROM risk_records AS sent LEFT JOIN readings USING (msg_partition, msg_offset)

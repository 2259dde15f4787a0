SELECT sent.msg_partition, sent.msg_offset, customer, score, "birthYear"
FROM risk_records AS sent LEFT JOIN last_profiles ON customer = email
WHERE customer IS NOT NULL

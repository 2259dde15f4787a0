SELECT msg_partition, msg_offset, customer, score, "birthYear"
FROM risk_records JOIN exported ON customer = email

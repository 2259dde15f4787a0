SELECT msg_partition, msg_offset, customer, score, "riskDate" FROM risk_records

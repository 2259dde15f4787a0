SELECT customer, score FROM risk_records

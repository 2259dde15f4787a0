SELECT customer, score, "riskDate" FROM log_records WHERE is_marked

SELECT file_id, line_no, customer, score, "riskDate" FROM log_records WHERE is_marked

SELECT DISTINCT customer, risk_time, score FROM on_time_readings

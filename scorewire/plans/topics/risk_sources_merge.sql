SELECT customer, risk_time, score, in_topic, in_log, first_seen FROM scorings

SELECT msg_partition, msg_offset, customer, risk_time, score,
    lag(risk_time) OVER history AS previous_time, lag(score) OVER history AS previous_score,
    score - lag(score) OVER history AS delta
FROM readings
WINDOW history AS (PARTITION BY customer ORDER BY risk_time, msg_partition, msg_offset)
QUALIFY abs(delta) >= 5

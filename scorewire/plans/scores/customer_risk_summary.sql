SELECT customer, count(*) AS readings, count(DISTINCT risk_time::DATE) AS active_days,
    min(risk_time) AS first_time, max(risk_time) AS last_time,
    first(score ORDER BY risk_time, msg_partition, msg_offset) AS first_score,
    last(score ORDER BY risk_time, msg_partition, msg_offset) AS last_score,
    avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM readings
GROUP BY customer

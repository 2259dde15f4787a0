SELECT customer, risk_time::DATE AS risk_day, count(*) AS readings, avg(score) AS mean_score,
    min(score) AS min_score, max(score) AS max_score,
    max(CASE WHEN msg_ts < TIMESTAMP '2024-03-25' THEN 1
        WHEN msg_ts < TIMESTAMP '2024-04-15' THEN 2 ELSE 3 END) AS last_load
FROM readings
GROUP BY ALL

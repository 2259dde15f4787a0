SELECT date_trunc('hour', risk_time) AS hour_start, count(*) AS readings,
    avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM on_time_readings
GROUP BY ALL

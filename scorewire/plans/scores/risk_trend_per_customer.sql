SELECT customer, count(*) AS readings, avg(score) AS mean_score,
    regr_slope(score, days) AS slope_per_day
FROM (
    SELECT *,
        (epoch_us(risk_time) - min(epoch_us(risk_time)) OVER (PARTITION BY customer)) / 86400e6
            AS days
    FROM on_time_readings
)
GROUP BY customer
HAVING count(DISTINCT risk_time::DATE) >= 3

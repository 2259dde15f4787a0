WITH marked AS (
    SELECT *,
        risk_time > lag(risk_time) OVER (PARTITION BY customer ORDER BY risk_time)
            + INTERVAL 30 MINUTE AS after_gap
    FROM on_time_readings
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer ORDER BY risk_time) AS visit
    FROM marked
)
SELECT customer, min(risk_time) AS start_time, max(risk_time) AS end_time, count(*) AS readings,
    avg(score) AS mean_score
FROM numbered
GROUP BY customer, visit

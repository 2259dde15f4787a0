WITH placed AS (
    SELECT score,
        time_bucket(INTERVAL 6 HOUR, risk_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start,
        CASE WHEN regexp_full_match("birthYear", '\d{4}')
            THEN try_cast("birthYear" AS INTEGER) // 10 * 10 END AS birth_decade
    FROM on_time_readings LEFT JOIN exported ON customer = email
)
SELECT window_start, birth_decade, count(*) AS readings, avg(score) AS mean_score
FROM placed
GROUP BY ALL

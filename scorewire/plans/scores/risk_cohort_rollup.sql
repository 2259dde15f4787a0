SELECT ['decade_week', 'decade', 'week', 'all'][grouping(birth_decade, week_start) + 1] AS grain,
    birth_decade, week_start, count(*) AS readings, count(DISTINCT customer) AS customers,
    count(*) FILTER (score < 0) AS negative, avg(score) AS mean_score
FROM (
    SELECT *, birth_year // 10 * 10 AS birth_decade,
        date_trunc('week', risk_time)::DATE AS week_start
    FROM cohort_readings
)
GROUP BY CUBE (birth_decade, week_start)
HAVING count(*) > 0

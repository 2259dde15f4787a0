SELECT count(*) AS customers,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS score_at_1950,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT birth_year - 1950 AS x, avg(score) AS y
    FROM cohort_readings
    WHERE birth_year IS NOT NULL
    GROUP BY customer, birth_year
)

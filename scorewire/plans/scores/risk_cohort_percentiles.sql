SELECT birth_year, n AS readings, scores[(n * 5 + 99) // 100] AS p05,
    scores[(n * 25 + 99) // 100] AS p25, scores[(n * 50 + 99) // 100] AS p50,
    scores[(n * 75 + 99) // 100] AS p75, scores[(n * 95 + 99) // 100] AS p95
FROM (
    SELECT birth_year, count(*) AS n, list_sort(list(score)) AS scores
    FROM cohort_readings
    GROUP BY birth_year
)

SELECT birth_year, count(DISTINCT customer) AS customers, count(*) AS readings,
    avg(score) AS mean_score, stddev_samp(score) AS stddev_score, min(score) AS min_score,
    max(score) AS max_score, sum(share) / count(DISTINCT customer) AS mean_of_customers
FROM (SELECT *, score / count(*) OVER (PARTITION BY customer) AS share FROM cohort_readings)
GROUP BY birth_year

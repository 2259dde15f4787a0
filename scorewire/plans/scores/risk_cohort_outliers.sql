SELECT msg_partition, msg_offset, customer, birth_year, score,
    (score - avg(score) OVER cohort) / stddev_samp(score) OVER cohort AS z_score
FROM cohort_readings
WHERE birth_year IS NOT NULL
WINDOW cohort AS (PARTITION BY birth_year)
QUALIFY min(score) OVER cohort < max(score) OVER cohort AND abs(z_score) > 3

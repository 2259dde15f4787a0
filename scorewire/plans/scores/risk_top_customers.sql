WITH latest AS (
    SELECT birth_year, customer,
        last(score ORDER BY risk_time, msg_partition, msg_offset) AS latest_score
    FROM cohort_readings
    WHERE birth_year IS NOT NULL
    GROUP BY birth_year, customer
), lists AS (
    SELECT *, 'highest' AS list_name,
        row_number() OVER (PARTITION BY birth_year ORDER BY latest_score DESC, customer) AS place
    FROM latest
    UNION ALL
    SELECT *, 'lowest', row_number() OVER (PARTITION BY birth_year ORDER BY latest_score, customer)
    FROM latest
)
SELECT birth_year, list_name, place::INTEGER AS rank_no, customer, latest_score
FROM lists
WHERE place <= 10

WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY customer) AS last_no,
        row_number() OVER (
            PARTITION BY customer ORDER BY risk_time, msg_partition, msg_offset) AS reading_no
    FROM readings
), negatives AS (
    SELECT *, reading_no - row_number() OVER (PARTITION BY customer ORDER BY reading_no) AS island
    FROM numbered
    WHERE score < 0
)
SELECT customer, row_number() OVER (PARTITION BY customer ORDER BY island) AS streak_no,
    min(risk_time) AS start_time, max(risk_time) AS end_time, count(*) AS readings,
    min(score) AS min_score, bool_or(reading_no = last_no) AS ongoing
FROM negatives
GROUP BY customer, island
HAVING count(*) >= 5

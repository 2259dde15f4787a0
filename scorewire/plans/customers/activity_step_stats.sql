WITH walks AS (
    SELECT (payload_body ->> 'customer') AS customer, (payload_body ->> 'startTime') AS start_time,
        try_cast(payload_body -> 'stepMillis' AS BIGINT[]) AS timings
    FROM envelopes
    WHERE customer IS NOT NULL AND start_time IS NOT NULL
        AND regexp_full_match((payload_body -> 'stepMillis')::VARCHAR, '\[\d{1,9}(,\d{1,9})*\]')
    QUALIFY row_number() OVER (
        PARTITION BY customer, start_time ORDER BY msg_ts, msg_partition, msg_offset) = 1
), each_step AS (
    SELECT *, abs(ms - lag(ms) OVER (PARTITION BY customer, start_time ORDER BY no)) AS change
    FROM (
        SELECT customer, start_time, unnest(timings) AS ms, generate_subscripts(timings, 1) AS no
        FROM walks
    )
)
SELECT customer, count(DISTINCT start_time) AS activities, count(*) AS steps, avg(ms) AS mean_ms,
    stddev_pop(ms) AS stddev_ms, list(ms ORDER BY ms)[(count(*) + 1) // 2] AS median_ms,
    avg(change) AS mean_change_ms
FROM each_step
GROUP BY customer

WITH activities AS (
    SELECT msg_partition, msg_offset, (payload_body ->> 'customer') AS customer,
        try_cast((payload_body ->> 'startTime') AS BIGINT) AS start_ms,
        try_cast((payload_body ->> 'stopTime') AS BIGINT) AS stop_ms
    FROM envelopes
    WHERE (payload_body ->> 'customer') IS NOT NULL
        AND regexp_full_match((payload_body ->> 'startTime'), '\d{1,14}')
        AND regexp_full_match((payload_body ->> 'stopTime'), '\d{1,14}')
)
SELECT done.msg_partition, done.msg_offset, done.customer, stop_ms - start_ms AS duration_ms,
    score, (epoch_us(risk_time) - stop_ms * 1000) // 1000 AS delay_ms
FROM activities AS done
LEFT JOIN readings ON readings.customer = done.customer
    AND epoch_us(risk_time) BETWEEN stop_ms * 1000 AND (stop_ms + 600000) * 1000
QUALIFY row_number() OVER (
    PARTITION BY done.msg_partition, done.msg_offset
    ORDER BY risk_time, readings.msg_partition, readings.msg_offset) = 1

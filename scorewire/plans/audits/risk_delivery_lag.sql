WITH lags AS (
    SELECT arrival_day, (micros - (micros % 1000 + 1000) % 1000) // 1000 AS lag_ms
    FROM (
        SELECT msg_ts::DATE AS arrival_day, epoch_us(msg_ts) - epoch_us(risk_time) AS micros
        FROM readings
    )
)
SELECT arrival_day, count(*) AS readings, count(*) FILTER (lag_ms < 0) AS early,
    count(*) FILTER (lag_ms > 86400000) AS over_a_day,
    list_sort(list(lag_ms))[(count(*) * 50 + 99) // 100] AS p50_ms,
    list_sort(list(lag_ms))[(count(*) * 99 + 99) // 100] AS p99_ms,
    max(lag_ms) AS max_ms
FROM lags
GROUP BY arrival_day

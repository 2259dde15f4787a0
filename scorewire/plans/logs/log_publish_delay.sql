WITH sent AS (
    SELECT server_name,
        try_cast(regexp_extract(line_text, ' with timestamp: (\d{1,14})$', 1) AS BIGINT) * 1000
            - epoch_us(risk_time) AS micros
    FROM log_records
), servers AS (
    SELECT server_name, count(*) AS sends,
        list_sort(list((micros - (micros % 1000 + 1000) % 1000) // 1000)) AS delays
    FROM sent
    WHERE micros IS NOT NULL
    GROUP BY server_name
)
SELECT server_name, sends, delays[(sends * 50 + 99) // 100] AS p50_ms,
    delays[(sends * 95 + 99) // 100] AS p95_ms, delays[sends] AS max_ms
FROM servers

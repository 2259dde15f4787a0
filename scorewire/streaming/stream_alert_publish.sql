WITH signals AS (
    SELECT *, if(score <= -5, 'raised', 'cleared') AS kind
    FROM readings WHERE score <= -5 OR score >= 0
), alerts AS (
    SELECT customer, kind, msg_ts AS alert_ts FROM signals
    QUALIFY kind <> lag(kind, 1, 'cleared') OVER (
        PARTITION BY customer ORDER BY msg_ts, msg_partition, msg_offset)
    UNION ALL
    SELECT customer, 'silent', msg_ts + INTERVAL 72 HOUR AS alert_ts
    FROM (SELECT DISTINCT customer, msg_ts FROM readings)
    QUALIFY alert_ts < coalesce(
        lead(msg_ts) OVER (PARTITION BY customer ORDER BY msg_ts), max(msg_ts) OVER ())
)
SELECT customer AS key, json_merge_patch('{}', json_object(
    'customer', customer, 'kind', kind, 'alertTime', strftime(alert_ts, '%Y-%m-%dT%H:%M:%S.%gZ'),
    'birthYear', (
        SELECT max_by("birthYear", (msg_ts, msg_partition, msg_offset)) FROM profiles
        WHERE email = customer AND msg_ts <= alert_ts)
))::VARCHAR AS value
FROM alerts

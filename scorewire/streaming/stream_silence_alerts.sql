SELECT customer, msg_ts AS last_ts, msg_ts + INTERVAL 72 HOUR AS alert_ts
FROM (SELECT DISTINCT customer, msg_ts FROM readings)
QUALIFY alert_ts < coalesce(
    lead(msg_ts) OVER (PARTITION BY customer ORDER BY msg_ts), max(msg_ts) OVER ())

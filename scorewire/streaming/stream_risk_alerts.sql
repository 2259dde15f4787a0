SELECT *
FROM (
    SELECT msg_partition, msg_offset, customer, msg_ts, score,
        if(score <= -5, 'raised', 'cleared') AS alert_state
    FROM readings
    WHERE score <= -5 OR score >= 0
)
QUALIFY alert_state <> lag(alert_state, 1, 'cleared') OVER (
    PARTITION BY customer ORDER BY msg_ts, msg_partition, msg_offset)

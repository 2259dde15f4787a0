SELECT msg_partition, msg_offset, customer, risk_time, score,
    count(*) OVER last_week AS readings_7d, avg(score) OVER last_week AS mean_7d
FROM readings
WINDOW last_week AS (
    PARTITION BY customer ORDER BY epoch_us(risk_time)
    RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW
)

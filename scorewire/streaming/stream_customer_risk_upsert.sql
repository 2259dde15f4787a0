WITH last_readings AS (
    SELECT * FROM on_time_readings
    QUALIFY row_number() OVER (
        PARTITION BY customer ORDER BY risk_time DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT coalesce(customer, email) AS customer, score, risk_time, "birthYear"
FROM last_readings FULL JOIN last_profiles ON customer = email

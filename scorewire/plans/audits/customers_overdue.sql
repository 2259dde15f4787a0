SELECT email, max(msg_ts) AS last_ts, count(customer) AS readings
FROM (SELECT email FROM profiles UNION SELECT email FROM customer_export WHERE email IS NOT NULL)
LEFT JOIN readings ON customer = email
GROUP BY email
HAVING max(msg_ts) IS NULL
    OR max(msg_ts) < (SELECT max(msg_ts) - INTERVAL 336 HOUR FROM risk_messages)

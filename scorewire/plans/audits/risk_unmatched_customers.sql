WITH spellings AS (
    SELECT *,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS spelling
    FROM (
        SELECT email, true AS is_profile FROM profiles
        UNION
        SELECT customer, false FROM risk_records
    )
), near AS (
    SELECT email, min(email) FILTER (is_profile) OVER (PARTITION BY spelling) AS near_email
    FROM spellings
)
SELECT customer, count(*) AS messages, max(msg_ts) AS last_ts, min(near_email) AS near_email,
    customer IN (SELECT email FROM customer_export WHERE email IS NOT NULL) AS in_export
FROM risk_records JOIN near ON customer = near.email
WHERE customer NOT IN (SELECT email FROM profiles)
GROUP BY customer

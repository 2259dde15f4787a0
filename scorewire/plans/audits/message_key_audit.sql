WITH spelled AS (
    SELECT *,
        list_transform([key_text, customer], lambda email: translate(
            trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS loose
    FROM risk_records
)
SELECT
    CASE WHEN customer IS NULL THEN 'no_customer'
        WHEN key_text IS NULL THEN 'no_key'
        WHEN key_text = customer THEN 'same'
        WHEN loose[1] = loose[2] THEN 'other_spelling'
        ELSE 'different' END AS key_status,
    count(*) AS messages, count(DISTINCT customer) AS customers, min(msg_ts) AS first_ts,
    max(msg_ts) AS last_ts
FROM spelled
GROUP BY ALL

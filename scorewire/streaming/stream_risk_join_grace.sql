WITH candidates AS (
    SELECT sent.msg_partition, sent.msg_offset, customer, score,
        last("birthYear" ORDER BY saved.msg_ts, saved.msg_partition, saved.msg_offset)
            FILTER (saved.msg_ts <= sent.msg_ts) AS known,
        first("birthYear" ORDER BY saved.msg_ts, saved.msg_partition, saved.msg_offset)
            FILTER (saved.msg_ts > sent.msg_ts) AS waited
    FROM risk_records AS sent
    LEFT JOIN profiles AS saved
        ON customer = email AND saved.msg_ts <= sent.msg_ts + INTERVAL 1 HOUR
    WHERE customer IS NOT NULL
    GROUP BY ALL
)
SELECT msg_partition, msg_offset, customer, score, coalesce(known, waited) AS "birthYear",
    CASE WHEN known IS NOT NULL THEN 'known' WHEN waited IS NOT NULL THEN 'waited'
        ELSE 'unmatched' END AS match_kind
FROM candidates

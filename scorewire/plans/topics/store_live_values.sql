WITH last_writes AS (
    SELECT store_key, value_text, msg_ts AS written_at,
        CASE WHEN regexp_full_match("expiredValue", '\d{1,10}') THEN make_timestamp(
            epoch_us(msg_ts) + try_cast("expiredValue" AS BIGINT)
                * CASE "expiredType" WHEN 'SECOND' THEN 1000000 WHEN 'MS' THEN 1000 END
        ) END AS expires_at
    FROM envelopes
    WHERE store_key IS NOT NULL AND value_text IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_key ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT * FROM last_writes
WHERE expires_at IS NULL OR expires_at > (SELECT max(msg_ts) FROM change_messages)

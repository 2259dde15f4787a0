SELECT msg_partition, msg_offset,
    CASE WHEN body IS NULL OR ("zSetEntries"[1].element IS NOT NULL AND payload IS NULL)
            THEN 'dead_letter'
        WHEN (payload_body ->> 'email') IS NOT NULL AND (payload_body ->> 'birthDay') IS NOT NULL
            THEN 'customers'
        WHEN (payload_body ->> 'startTime') IS NOT NULL THEN 'activities'
        WHEN value IS NOT NULL THEN 'plain_values'
        ELSE 'other' END AS route,
    payload
FROM envelopes

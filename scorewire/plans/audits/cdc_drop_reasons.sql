SELECT string_split(store_key, ':')[1] AS key_family,
    CASE WHEN body IS NULL THEN 'malformed'
        WHEN "zSetEntries"[1].element IS NULL THEN 'no_entry'
        WHEN payload IS NULL THEN 'bad_base64'
        WHEN payload_body IS NULL THEN 'not_json'
        WHEN (payload_body ->> 'email') IS NULL THEN 'no_email'
        WHEN (payload_body ->> 'birthDay') IS NULL THEN 'no_birth_day'
        ELSE 'profile' END AS outcome,
    count(*) AS messages
FROM envelopes
GROUP BY ALL

WITH mentions AS (
    SELECT (element_body ->> 'email') AS email, (element_body ->> 'birthDay') AS birth_day,
        msg_ts AS recorded_at, [msg_partition, msg_offset, entry_no] AS position, true AS is_stored
    FROM entries
    UNION ALL
    SELECT email, birth_day, make_timestamp(epoch_us(exported_at)), NULL, false FROM customer_export
), years AS (
    SELECT *,
        try_cast(regexp_extract(birth_day,
            '(?:^|\D)(\d{4})(?:(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01]))?(?:\D|$)', 1) AS INTEGER)
            AS birth_year,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS spelling
    FROM mentions
), candidates AS (
    SELECT customer, birth_year, recorded_at, position,
        CASE WHEN email <> customer THEN 3 WHEN is_stored THEN 1 WHEN NOT is_stored THEN 2 END
            AS source_no
    FROM (SELECT DISTINCT customer FROM risk_records WHERE customer IS NOT NULL)
    LEFT JOIN years ON (is_stored OR email = customer)
        AND year(recorded_at) - birth_year BETWEEN 0 AND 120
        AND spelling = translate(
            trim(customer, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
)
SELECT customer, birth_year, ['store', 'export', 'similar_email'][source_no] AS source
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY customer ORDER BY source_no, recorded_at DESC, position DESC, birth_year DESC) = 1

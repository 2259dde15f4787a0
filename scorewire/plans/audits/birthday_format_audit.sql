SELECT
    CASE WHEN "birthDay" = '' THEN 'empty'
        WHEN regexp_full_match("birthDay", '\d{4}-\d\d-\d\d') THEN
            CASE WHEN try_cast("birthDay" AS DATE) > msg_ts::DATE THEN 'future'
                WHEN try_cast("birthDay" AS DATE) >= DATE '0001-01-01' THEN 'iso_date'
                ELSE 'impossible' END
        WHEN regexp_full_match("birthYear", '\d{4}') THEN 'year_usable'
        ELSE 'unusable' END AS layout,
    count(*) AS profiles, count(DISTINCT email) AS emails, min("birthDay") AS example
FROM profiles
GROUP BY ALL

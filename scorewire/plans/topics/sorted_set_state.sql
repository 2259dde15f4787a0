WITH commands AS (
    SELECT store_key, element_text AS member_text, score_value,
        coalesce("existType", '') AS condition, coalesce(incr, false) AS is_increment,
        row_number() OVER (ORDER BY msg_ts, msg_partition, msg_offset, entry_no) AS step
    FROM entries
    WHERE store_key IS NOT NULL AND element_text IS NOT NULL AND score_value IS NOT NULL
), with_presence AS (
    SELECT *,
        count(*) FILTER (condition <> 'XX') OVER (
            PARTITION BY store_key, member_text ORDER BY step
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) > 0 AS is_present
    FROM commands
), applied AS (
    SELECT *,
        max(if(is_increment, 0, step)) OVER (PARTITION BY store_key, member_text) AS last_set
    FROM with_presence
    WHERE condition <> if(is_present, 'NX', 'XX')
)
SELECT store_key, member_text, sum(score_value ORDER BY step) AS score
FROM applied
WHERE step >= last_set
GROUP BY ALL

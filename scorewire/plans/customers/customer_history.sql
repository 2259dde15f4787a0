WITH marked AS (
    SELECT *, "birthDay" IS DISTINCT FROM lag("birthDay") OVER arrival AS starts,
        row_number() OVER arrival AS save_no, count(*) OVER (PARTITION BY email) AS all_saves
    FROM profiles
    WINDOW arrival AS (PARTITION BY email ORDER BY msg_ts, msg_partition, msg_offset)
)
SELECT email, (row_number() OVER versions)::INTEGER AS version_no, "birthDay",
    msg_ts AS valid_from, lead(msg_ts) OVER versions AS valid_to,
    coalesce(lead(save_no) OVER versions, all_saves + 1) - save_no AS saves
FROM marked
WHERE starts
WINDOW versions AS (PARTITION BY email ORDER BY save_no)

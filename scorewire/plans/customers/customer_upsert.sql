SELECT email, coalesce("birthDay", birth_day) AS "birthDay",
    coalesce(saved."birthYear", exported."birthYear") AS "birthYear",
    CASE WHEN birth_day IS NULL THEN 'inserted'
        WHEN birth_day <> saved."birthDay" THEN 'updated'
        ELSE 'unchanged' END AS change_kind,
    msg_ts AS changed_at
FROM exported FULL JOIN last_profiles AS saved USING (email)

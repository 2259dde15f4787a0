SELECT msg_partition, msg_offset, email, "birthYear",
    lag("birthYear") OVER (PARTITION BY email ORDER BY msg_ts, msg_partition, msg_offset)
        AS previous_year
FROM profiles
QUALIFY "birthYear" IS DISTINCT FROM previous_year

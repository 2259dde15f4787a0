WITH RECURSIVE traits AS (
    SELECT email, 'phone ' || phone AS trait FROM profiles WHERE phone <> ''
    UNION
    SELECT email, 'spelling ' ||
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM profiles
), reached AS (
    SELECT email, email AS other FROM traits
    UNION
    SELECT reached.email, far.email
    FROM reached
    JOIN traits AS near ON near.email = reached.other
    JOIN traits AS far ON far.trait = near.trait
)
SELECT email, min(other) AS group_email, count(*) AS group_size FROM reached GROUP BY email

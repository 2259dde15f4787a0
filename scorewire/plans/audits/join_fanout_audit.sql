SELECT email, count(*) - count("birthYear") AS risk_messages, count("birthYear") AS profiles,
    count(DISTINCT "birthYear") AS birth_years,
    (count(*) - count("birthYear")) * count("birthYear") AS joined_rows
FROM (
    SELECT email, "birthYear" FROM profiles
    UNION ALL
    SELECT customer, NULL FROM risk_records WHERE customer IS NOT NULL
)
GROUP BY email

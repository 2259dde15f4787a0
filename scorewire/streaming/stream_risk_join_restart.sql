SELECT customer, score, email, "birthYear",
    if(greatest(risk_ts, profile_ts) < TIMESTAMP '2024-04-01', 1, 2) AS run_no
FROM pairs

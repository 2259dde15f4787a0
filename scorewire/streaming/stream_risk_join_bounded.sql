SELECT customer, score, "birthYear", risk_ts, profile_ts
FROM pairs
WHERE risk_ts BETWEEN profile_ts - INTERVAL 1 HOUR AND profile_ts + INTERVAL 24 HOUR

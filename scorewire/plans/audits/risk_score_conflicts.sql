SELECT customer, risk_time, count(*) AS readings, min(score) AS min_score, max(score) AS max_score
FROM readings
GROUP BY customer, risk_time
HAVING count(DISTINCT score) > 1

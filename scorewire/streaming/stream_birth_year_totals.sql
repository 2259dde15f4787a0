SELECT "birthYear", count(*) AS records, count(score_value) AS scored,
    avg(score_value) AS mean_score
FROM pairs
GROUP BY "birthYear"

WITH visits AS (
    SELECT customer, list(DISTINCT date_trunc('week', msg_ts)::DATE) AS weeks
    FROM readings GROUP BY customer
), grid AS (
    SELECT weeks, cohort_week,
        unnest(generate_series(0, (last_week - cohort_week) // 7))::INTEGER AS week_no
    FROM (
        SELECT weeks, list_min(weeks) AS cohort_week, max(list_max(weeks)) OVER () AS last_week
        FROM visits
    )
), marked AS (
    SELECT *, list_contains(weeks, cohort_week + 7 * week_no) AS is_active,
        week_no > 0 AND NOT list_contains(weeks, cohort_week + 7 * (week_no - 1)) AS was_away
    FROM grid
)
SELECT cohort_week, week_no, count(*) AS cohort_size, count(*) FILTER (is_active) AS active,
    count(*) FILTER (is_active AND was_away) AS returned, active / cohort_size AS active_share
FROM marked
GROUP BY cohort_week, week_no

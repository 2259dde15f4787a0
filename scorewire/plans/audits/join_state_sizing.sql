WITH bounds AS (
    SELECT unnest([1, 24, 168, 672]) AS bound_hours
), records AS (
    SELECT msg_ts FROM risk_records WHERE customer IS NOT NULL UNION ALL SELECT msg_ts FROM profiles
), per_score AS (
    SELECT bound_hours, count(*) AS pairs, count(*) FILTER (
        abs(epoch_us(risk.msg_ts) - epoch_us(saved.msg_ts)) <= bound_hours * 3600000000) AS kept
    FROM bounds, risk_records risk JOIN profiles saved ON customer = email
    GROUP BY bound_hours, risk.msg_partition, risk.msg_offset
), held AS (
    SELECT bound_hours, msg_ts, count(*) OVER (
        PARTITION BY bound_hours ORDER BY epoch_us(msg_ts)
        RANGE bound_hours * 3600000000 PRECEDING) AS records
    FROM bounds, records
), peaks AS (
    SELECT * FROM held
    QUALIFY row_number() OVER (PARTITION BY bound_hours ORDER BY records DESC, msg_ts) = 1
)
SELECT bound_hours, coalesce(sum(kept), 0)::BIGINT AS pairs_kept,
    coalesce(sum(pairs - kept), 0)::BIGINT AS pairs_lost, count(*) FILTER (kept = 0) AS scores_lost,
    coalesce(max(records), 0) AS peak_records, max(msg_ts) AS peak_at
FROM bounds LEFT JOIN per_score USING (bound_hours) LEFT JOIN peaks USING (bound_hours)
GROUP BY bound_hours

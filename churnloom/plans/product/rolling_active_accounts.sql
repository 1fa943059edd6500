-- uses: usage_with_account
WITH active AS (
    SELECT DISTINCT account_id, usage_date AS used_on FROM usage_with_account WHERE account_id IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(used_on), max(used_on), INTERVAL 1 DAY))::DATE AS usage_date FROM active
)
SELECT
    usage_date,
    count(DISTINCT account_id) FILTER (used_on = usage_date) AS active_1d,
    count(DISTINCT account_id) FILTER (used_on > usage_date - 7) AS active_7d,
    count(DISTINCT account_id) AS active_28d,
    active_1d / nullif(active_28d, 0) AS stickiness
FROM days LEFT JOIN active ON used_on BETWEEN usage_date - 27 AND usage_date
GROUP BY usage_date

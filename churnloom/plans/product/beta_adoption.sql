-- uses: usage_with_account
WITH in_beta AS (
    SELECT
        *,
        date_trunc('week', usage_date)::DATE AS week_start,
        min(week_start) OVER (PARTITION BY feature_name, account_id) AS first_week
    FROM usage_with_account
    WHERE is_beta_feature AND feature_name IS NOT NULL AND usage_date IS NOT NULL AND account_id IS NOT NULL
)
SELECT
    feature_name,
    week_start,
    count(*) AS usage_events,
    count(DISTINCT account_id) AS active_accounts,
    count(DISTINCT account_id) FILTER (first_week = week_start) AS new_accounts,
    (SELECT count(DISTINCT account_id) FROM in_beta o
     WHERE o.feature_name = b.feature_name AND o.week_start <= b.week_start) AS cumulative_accounts,
    count(*) FILTER (error_count > 0) / count(*) * 100 AS error_event_pct
FROM in_beta b
GROUP BY feature_name, week_start

-- uses: usage_rollup, usage_with_account
SELECT
    account_id, total_usage_events, total_usage_count, unique_features_used,
    max(usage_date) AS last_usage_date, engagement_score
FROM usage_rollup JOIN usage_with_account USING (account_id)
GROUP BY ALL

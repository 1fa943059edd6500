-- uses: clean_feature_usage, clean_subscriptions
WITH totals AS (
    SELECT
        account_id,
        count(*) AS total_usage_events,
        coalesce(sum(usage_count), 0)::BIGINT AS total_usage_count,
        coalesce(sum(usage_duration_secs), 0)::BIGINT AS total_usage_duration,
        avg(usage_duration_secs) AS avg_usage_duration,
        coalesce(sum(error_count), 0) AS total_errors,
        count(DISTINCT feature_name) AS unique_features_used,
        count(*) FILTER (is_beta_feature) AS beta_feature_usage
    FROM clean_feature_usage JOIN clean_subscriptions USING (subscription_id)
    GROUP BY account_id
)
SELECT
    *,
    round_even((unique_features_used / nullif(max(unique_features_used) OVER (), 0) * 50
                + total_usage_count / nullif(max(total_usage_count) OVER (), 0) * 50) * 100, 0) / 100
        AS engagement_score
FROM totals

-- uses: account_segments, ticket_rollup
SELECT
    a.* RENAME (is_trial AS is_trial_x, churn_flag AS is_churned),
    s.* EXCLUDE (account_id) RENAME (is_trial AS is_trial_y),
    u.* EXCLUDE (account_id) REPLACE (
        coalesce(total_usage_events, 0) AS total_usage_events,
        coalesce(total_errors, 0) AS total_errors,
        coalesce(unique_features_used, 0) AS unique_features_used,
        coalesce(engagement_score, 0) AS engagement_score
    ),
    t.* EXCLUDE (account_id) REPLACE (coalesce(total_tickets, 0) AS total_tickets),
    g.* EXCLUDE (account_id)
FROM clean_accounts a
LEFT JOIN subscription_rollup s USING (account_id)
LEFT JOIN usage_rollup u USING (account_id)
LEFT JOIN ticket_rollup t USING (account_id)
LEFT JOIN account_segments g USING (account_id)

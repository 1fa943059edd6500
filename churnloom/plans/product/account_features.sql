-- uses: usage_with_account, clean_accounts
-- One row per known account and feature that it has used.
SELECT account_id, churn_flag, feature_name, count(*) AS usage_events
FROM usage_with_account JOIN clean_accounts USING (account_id)
WHERE feature_name IS NOT NULL
GROUP BY ALL

-- uses: clean_accounts, clean_churn_events, usage_with_account
WITH latest AS (
    FROM clean_churn_events
    WHERE churn_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY churn_date DESC, churn_event_id, reason_code NULLS LAST) = 1
), betas AS (
    SELECT feature_name, max(usage_date) AS beta_end FROM usage_with_account WHERE is_beta_feature GROUP BY ALL
), releases AS (
    SELECT feature_name, min(usage_date) AS release_date
    FROM usage_with_account JOIN betas USING (feature_name)
    WHERE usage_date > beta_end AND is_beta_feature IS NOT NULL
    GROUP BY ALL
)
SELECT
    account_id, account_name, churn_date, feature_name, release_date,
    count(DISTINCT usage_date) FILTER (is_beta_feature AND usage_date <= churn_date) AS beta_days
FROM clean_accounts
JOIN latest USING (account_id)
JOIN releases ON release_date > churn_date
LEFT JOIN usage_with_account USING (account_id, feature_name)
WHERE churn_flag AND reason_code = 'features'
GROUP BY ALL

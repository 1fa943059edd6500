-- uses: account_features
WITH rates AS (
    SELECT
        feature_name,
        count(*) AS adopters,
        count(*) FILTER (churn_flag) AS churned_adopters,
        avg(churn_flag::INTEGER) * 100 AS adopter_churn_pct,
        (SELECT avg(churn_flag::INTEGER) * 100 FROM clean_accounts
         WHERE account_id NOT IN (SELECT account_id FROM account_features o WHERE o.feature_name = f.feature_name))
            AS other_churn_pct
    FROM account_features f
    WHERE churn_flag IS NOT NULL
    GROUP BY feature_name
)
SELECT *, adopter_churn_pct / nullif(other_churn_pct, 0) AS lift FROM rates

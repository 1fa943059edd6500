-- uses: clean_accounts
SELECT * EXCLUDE (churn_flag), churn_flag AS is_churned FROM clean_accounts

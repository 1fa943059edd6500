-- uses: clean_churn_events, clean_subscriptions, clean_accounts
SELECT
    e.account_id, churn_date, subscription_id, s.plan_tier AS billed_plan, mrr_amount,
    (churn_date - start_date)::INTEGER AS days_on_plan, a.plan_tier AS initial_plan
FROM clean_churn_events e
LEFT JOIN clean_subscriptions s ON s.account_id = e.account_id AND start_date < churn_date
LEFT JOIN clean_accounts a ON a.account_id = e.account_id
WHERE churn_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY e.account_id, churn_date ORDER BY start_date DESC, mrr_amount DESC NULLS LAST, subscription_id) = 1

-- uses: master_accounts
SELECT account_id, account_name, plan_tier, max_tenure_months, engagement_score, total_mrr
FROM master_accounts
WHERE HighRisk = 1 AND NOT is_churned

-- uses: clean_accounts
SELECT plan_tier, avg(churn_flag::INTEGER) * 100 AS churn_rate_pct
FROM clean_accounts
WHERE plan_tier IS NOT NULL
GROUP BY plan_tier

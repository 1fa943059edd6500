-- uses: revenue_tiers, usage_rollup
SELECT
    account_id,
    CASE WHEN max_tenure_months <= 3 THEN '0-3 Months' WHEN max_tenure_months <= 6 THEN '4-6 Months'
         WHEN max_tenure_months <= 12 THEN '7-12 Months' WHEN max_tenure_months <= 24 THEN '13-24 Months'
         ELSE '24+ Months' END AS TenureGroup,
    coalesce(strftime(signup_date, '%Y-%m'), 'NaT') AS signup_month,
    year(signup_date)::INTEGER AS signup_year,
    coalesce(year(signup_date) || 'Q' || quarter(signup_date), 'NaT') AS signup_quarter,
    RevenueTier,
    CASE WHEN engagement_score <= -1 THEN NULL WHEN coalesce(engagement_score, 0) <= 25 THEN 'Very Low'
         WHEN engagement_score <= 50 THEN 'Low' WHEN engagement_score <= 75 THEN 'Medium'
         WHEN engagement_score <= 100 THEN 'High' END AS EngagementTier,
    round_even(avg_tenure_months * avg_mrr * 100, 0) / 100 AS CLV,
    if(coalesce(engagement_score, 0) < 25 AND plan_tier IN ('Basic', 'Free') AND max_tenure_months <= 3, 1, 0)
        AS HighRisk
FROM clean_accounts
LEFT JOIN subscription_rollup USING (account_id)
LEFT JOIN usage_rollup USING (account_id)
LEFT JOIN revenue_tiers USING (account_id)

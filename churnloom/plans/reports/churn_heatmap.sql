-- uses: master_accounts
SELECT
    plan_tier,
    TenureGroup,
    count(*) FILTER (is_churned) AS Churned,
    count(is_churned) AS Total,
    round_even(Churned / nullif(Total, 0) * 100 * 100, 0) / 100 AS ChurnRate_pct
FROM master_accounts
WHERE plan_tier IS NOT NULL
GROUP BY plan_tier, TenureGroup

-- uses: master_accounts
-- The figures of every signup month, and of every signup quarter.
SELECT
    signup_month,
    signup_quarter,
    count(is_churned) AS TotalAccounts,
    count(*) FILTER (is_churned) AS Churned,
    round_even(sum(max_tenure_months::DECIMAL(18, 1))::DOUBLE / count(max_tenure_months) * 100, 0) / 100 AS AvgTenure,
    round_even(sum(avg_mrr::DECIMAL(38, 9))::DOUBLE / count(avg_mrr) * 100, 0) / 100 AS AvgMRR,
    round_even(coalesce(sum(total_mrr::DECIMAL(18, 6)), 0)::DOUBLE * 100, 0) / 100 AS TotalMRR,
    round_even(sum(CLV::DECIMAL(18, 2))::DOUBLE / count(CLV) * 100, 0) / 100 AS AvgCLV,
    round_even(sum(engagement_score::DECIMAL(18, 2))::DOUBLE / count(*) * 100, 0) / 100 AS AvgEngagement,
    TotalAccounts - Churned AS Retained,
    round_even(Churned / nullif(TotalAccounts, 0) * 100 * 100, 0) / 100 AS ChurnRate_pct,
    round_even((100 - ChurnRate_pct) * 100, 0) / 100 AS RetentionRate_pct,
    round_even(coalesce(sum(total_mrr::DECIMAL(18, 6)) FILTER (is_churned), 0)::DOUBLE * 100, 0) / 100 AS MRRLost
FROM master_accounts
GROUP BY GROUPING SETS (signup_month, signup_quarter)

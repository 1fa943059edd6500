-- uses: master_accounts
WITH cards AS (
    SELECT
        count(*)::DOUBLE AS "Total Accounts",
        (count(*) FILTER (is_churned))::DOUBLE AS "Churned",
        "Total Accounts" - "Churned" AS "Retained",
        round_even("Churned" / nullif("Total Accounts", 0) * 100 * 100, 0) / 100 AS "Churn Rate (%)",
        round_even((100 - "Churn Rate (%)") * 100, 0) / 100 AS "Retention Rate (%)",
        round_even(avg(max_tenure_months) FILTER (NOT is_churned) * 10, 0) / 10 AS "Avg Tenure - Active (months)",
        round_even(avg(max_tenure_months) FILTER (is_churned) * 10, 0) / 10 AS "Avg Tenure - Churned (months)",
        round_even(avg(CLV) FILTER (NOT is_churned) * 100, 0) / 100 AS "Avg CLV - Active ($)",
        round_even(avg(CLV) FILTER (is_churned) * 100, 0) / 100 AS "Avg CLV - Churned ($)",
        round_even(coalesce(sum(total_mrr), 0) * 100, 0) / 100 AS "Total MRR ($)",
        round_even(coalesce(sum(total_mrr) FILTER (is_churned), 0) * 100, 0) / 100 AS "MRR Lost to Churn ($)",
        coalesce(sum(HighRisk), 0)::DOUBLE AS "High Risk Accounts"
    FROM master_accounts
)
FROM cards UNPIVOT INCLUDE NULLS ("Value" FOR Metric IN (COLUMNS(*)))

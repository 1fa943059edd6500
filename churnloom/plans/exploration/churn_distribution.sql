WITH counts AS (
    SELECT 'Churned' AS status, count(*) FILTER (churn_flag) AS account_count FROM accounts
    UNION ALL
    SELECT 'Retained', count(*) FILTER (churn_flag IS NOT TRUE) FROM accounts
)
SELECT *, round_even(account_count / nullif(sum(account_count) OVER (), 0) * 100 * 10, 0) / 10 AS share_pct
FROM counts

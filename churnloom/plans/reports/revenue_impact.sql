-- uses: master_accounts
WITH overall AS (
    SELECT
        coalesce(sum(total_mrr), 0) AS total_mrr,
        coalesce(sum(total_mrr) FILTER (is_churned), 0) AS mrr_lost,
        avg(CLV) FILTER (NOT is_churned) AS avg_clv_retained,
        avg(CLV) FILTER (is_churned) AS avg_clv_churned
    FROM master_accounts
)
SELECT
    total_mrr, mrr_lost, mrr_lost / nullif(total_mrr, 0) * 100 AS mrr_lost_pct, mrr_lost * 0.2 AS recoverable_mrr,
    avg_clv_retained, avg_clv_churned, avg_clv_retained - avg_clv_churned AS clv_gap
FROM overall

-- uses: clean_accounts, subscription_rollup
WITH ranked AS (
    SELECT
        account_id,
        round_even(r.total_mrr * 100, 0) / 100 AS in_cents,
        row_number() OVER (ORDER BY in_cents, account_id) AS mrr_rank,
        4 * (mrr_rank - 1) / greatest(count(*) OVER () - 1, 1) AS quartile
    FROM clean_accounts JOIN subscription_rollup r USING (account_id)
)
SELECT
    account_id,
    in_cents AS total_mrr,
    mrr_rank,
    CASE WHEN quartile <= 1 THEN 'Low' WHEN quartile <= 2 THEN 'Medium'
         WHEN quartile <= 3 THEN 'High' WHEN quartile <= 4 THEN 'Very High' END AS RevenueTier
FROM clean_accounts LEFT JOIN ranked USING (account_id)

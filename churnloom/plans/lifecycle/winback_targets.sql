-- uses: clean_accounts, subscription_rollup, clean_churn_events
WITH latest AS (
    FROM clean_churn_events
    WHERE churn_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY churn_date DESC, churn_event_id, reason_code NULLS LAST) = 1
), targets AS (
    SELECT
        account_id, account_name, reason_code, churn_date,
        round_even(coalesce(total_mrr, 0) * 100, 0) / 100 AS total_mrr
    FROM clean_accounts JOIN latest USING (account_id) LEFT JOIN subscription_rollup USING (account_id)
    WHERE churn_flag AND reason_code IN ('features', 'budget')
)
SELECT *, (row_number() OVER (PARTITION BY reason_code ORDER BY total_mrr DESC, account_id))::INTEGER AS target_rank
FROM targets
QUALIFY target_rank <= 100

-- uses: month_end_payments
WITH paid AS (
    SELECT account_id, month_end, sum(amount)::DECIMAL(38, 2) AS mrr
    FROM month_end_payments
    GROUP BY ALL
    HAVING mrr > 0
), followed AS (
    SELECT
        account_id,
        min(month_end) AS first_paid,
        last_day(unnest(range(date_trunc('month', min(month_end)), DATE '2025-03-01', INTERVAL 1 MONTH))) AS month_end
    FROM paid
    GROUP BY account_id
), steps AS (
    SELECT
        *,
        coalesce(mrr, 0) AS closing,
        coalesce(lag(mrr) OVER (PARTITION BY account_id ORDER BY month_end), 0) AS opening
    FROM followed LEFT JOIN paid USING (account_id, month_end)
)
SELECT
    month_end,
    sum(opening)::DOUBLE AS opening_mrr,
    sum(if(month_end = first_paid, closing, 0))::DOUBLE AS new_mrr,
    sum(if(month_end > first_paid AND opening = 0, closing, 0))::DOUBLE AS reactivated_mrr,
    sum(if(opening > 0, greatest(closing - opening, 0), 0))::DOUBLE AS expansion_mrr,
    sum(if(closing > 0, greatest(opening - closing, 0), 0))::DOUBLE AS contraction_mrr,
    sum(if(closing = 0, opening, 0))::DOUBLE AS churned_mrr,
    sum(closing)::DOUBLE AS closing_mrr,
    (opening_mrr + expansion_mrr - contraction_mrr - churned_mrr) / nullif(opening_mrr, 0) * 100 AS net_retention_pct
FROM steps
GROUP BY month_end

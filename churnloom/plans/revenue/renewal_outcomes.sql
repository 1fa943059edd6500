-- uses: paying_spells, clean_accounts, clean_subscriptions
WITH anniversaries AS (
    SELECT *, (spell_start + to_years(renewal_number))::DATE AS renewal
    FROM (SELECT *, unnest(range(1, 2026 - year(spell_start)))::INTEGER AS renewal_number FROM paying_spells)
), terms AS (
    SELECT
        account_id, renewal, renewal_number, billing_frequency, mrr_amount::DECIMAL(18, 6) AS amount,
        coalesce(spell_end > renewal + 30, true) AS is_kept,
        start_date <= renewal - 30 AND coalesce(end_date > renewal - 30, true) AS pays_before,
        start_date <= renewal + 30 AND coalesce(end_date > renewal + 30, true) AS pays_after
    FROM anniversaries JOIN clean_subscriptions USING (account_id)
    WHERE mrr_amount > 0 AND renewal <= DATE '2025-01-29' AND coalesce(spell_end > renewal - 30, true)
), outcomes AS (
    SELECT
        account_id, renewal, renewal_number, is_kept,
        count(*) FILTER (pays_before AND billing_frequency = 'annual') > 0 AS has_annual,
        sum(amount) FILTER (pays_before) AS earlier,
        sum(amount) FILTER (pays_after AND is_kept) AS later
    FROM terms
    GROUP BY ALL
)
SELECT
    year(signup_date) || 'Q' || quarter(signup_date) AS signup_quarter, renewal_number, has_annual,
    count(*) AS renewals,
    count(*) FILTER (is_kept) AS kept,
    kept / renewals * 100 AS kept_pct,
    round_even(sum(earlier) * 100, 0)::DOUBLE / 100 AS mrr_before,
    round_even(coalesce(sum(later), 0) * 100, 0)::DOUBLE / 100 AS mrr_after
FROM outcomes JOIN clean_accounts USING (account_id)
WHERE signup_date IS NOT NULL
GROUP BY signup_quarter, renewal_number, has_annual

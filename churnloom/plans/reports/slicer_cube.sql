-- uses: master_accounts
WITH labelled AS (
    SELECT
        coalesce(COLUMNS(['plan_tier', 'industry', 'country', 'referral_source', 'signup_quarter']), '(none)'),
        is_churned,
        coalesce(total_mrr, 0)::DECIMAL(18, 6) AS mrr
    FROM master_accounts
), cells AS (
    SELECT
        coalesce(plan_tier, '(all)') AS plan_tier,
        coalesce(industry, '(all)') AS industry,
        coalesce(country, '(all)') AS country,
        coalesce(referral_source, '(all)') AS referral_source,
        coalesce(signup_quarter, '(all)') AS signup_quarter,
        count(*) AS account_count,
        count(*) FILTER (is_churned) AS churned,
        churned / nullif(count(is_churned), 0) * 100 AS churn_rate_pct,
        round_even(sum(mrr)::DOUBLE * 100, 0) / 100 AS total_mrr,
        round_even(sum(if(is_churned, mrr, 0))::DOUBLE * 100, 0) / 100 AS mrr_lost
    FROM labelled l
    GROUP BY CUBE (l.plan_tier, l.industry, l.country, l.referral_source, l.signup_quarter)
    HAVING count(*) > 0
)
SELECT *, mrr_lost / nullif(arg_max(mrr_lost, account_count) OVER (), 0) * 100 AS lost_share_pct FROM cells

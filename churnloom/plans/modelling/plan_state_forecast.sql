-- uses: month_end_payments
WITH RECURSIVE states(plan_state, level) AS (
    VALUES ('Lapsed', 0), ('Basic', 1), ('Pro', 2), ('Enterprise', 3)
), paid AS (
    SELECT account_id, month_end, max(level) AS level
    FROM month_end_payments JOIN states ON plan_tier = plan_state AND level > 0
    GROUP BY ALL
), followed AS (
    SELECT
        account_id,
        last_day(unnest(range(date_trunc('month', min(month_end)), DATE '2025-03-01', INTERVAL 1 MONTH))) AS month_end
    FROM paid
    GROUP BY account_id
), steps AS (
    SELECT
        coalesce(level, 0) AS origin,
        lead(origin) OVER (PARTITION BY account_id ORDER BY month_end) AS target
    FROM followed LEFT JOIN paid USING (account_id, month_end)
), chances AS (
    SELECT level, coalesce(target, level) AS next_level, count(*) / sum(count(*)) OVER (PARTITION BY level) AS chance
    FROM states LEFT JOIN steps ON origin = level AND target IS NOT NULL
    GROUP BY level, target
), forecast AS (
    SELECT 0 AS months_ahead, level, count(origin)::DOUBLE AS expected_accounts
    FROM states LEFT JOIN steps ON origin = level AND target IS NULL
    GROUP BY level
    UNION ALL
    SELECT months_ahead + 1, next_level, sum(expected_accounts * chance)
    FROM forecast JOIN chances USING (level)
    WHERE months_ahead < 24
    GROUP BY ALL
)
SELECT months_ahead, plan_state, expected_accounts FROM forecast JOIN states USING (level)

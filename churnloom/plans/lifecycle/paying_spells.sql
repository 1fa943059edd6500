-- uses: paying_terms
WITH marked AS (
    SELECT
        *,
        coalesce(start_date > max(stop_date) OVER (
            PARTITION BY account_id ORDER BY start_date, subscription_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM paying_terms
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY start_date))::INTEGER AS spell_number
    FROM marked
)
SELECT
    account_id,
    spell_number,
    min(start_date) AS spell_start,
    nullif(max(stop_date), DATE 'infinity') AS spell_end,
    count(*) AS subscription_count,
    (spell_start - lag(spell_end) OVER (PARTITION BY account_id ORDER BY spell_number))::INTEGER AS gap_days
FROM numbered
GROUP BY account_id, spell_number

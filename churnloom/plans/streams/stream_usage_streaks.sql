-- uses: usage_with_account
WITH days AS (
    SELECT
        account_id, usage_date, count(*) AS events, sum(usage_count) AS uses,
        usage_date - lag(usage_date) OVER (PARTITION BY account_id ORDER BY usage_date) AS pause
    FROM usage_with_account
    WHERE account_id IS NOT NULL AND usage_date IS NOT NULL
    GROUP BY account_id, usage_date
)
SELECT
    account_id,
    min(usage_date) AS first_date,
    max(usage_date) AS last_date,
    sum(events)::BIGINT AS usage_events,
    coalesce(sum(uses), 0)::BIGINT AS total_usage_count,
    DATE '2025-03-01' - last_date > 7 AS went_quiet
FROM (SELECT *, count(*) FILTER (pause > 7) OVER (PARTITION BY account_id ORDER BY usage_date) AS streak FROM days)
GROUP BY account_id, streak

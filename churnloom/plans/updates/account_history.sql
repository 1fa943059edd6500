-- uses: account_rows
WITH states AS (
    SELECT *, if(is_deleted, 'absent', (plan_tier, seats, is_trial, churn_flag)::VARCHAR) AS state
    FROM account_rows
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY update_id DESC) = 1
), turns AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    account_id,
    (count(*) FILTER (NOT is_deleted) OVER in_time)::INTEGER AS version_number,
    plan_tier, seats, is_trial, churn_flag,
    changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM turns
WINDOW in_time AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_deleted

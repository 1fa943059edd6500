-- uses: subscription_rows, snapshot_date
SELECT
    * EXCLUDE (update_id, changed_at, is_deleted),
    round_even((coalesce(end_date, (FROM snapshot_date)) - start_date) / 30 * 10, 0) / 10 AS tenure_months
FROM subscription_rows
WHERE update_id IS NULL

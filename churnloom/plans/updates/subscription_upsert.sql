-- uses: subscription_rows
SELECT * EXCLUDE (update_id, changed_at, is_deleted), update_id AS last_update_id
FROM subscription_rows
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
    AND NOT is_deleted

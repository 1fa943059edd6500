-- uses: account_rows
SELECT * EXCLUDE (update_id, changed_at, is_deleted) FROM account_rows WHERE update_id IS NULL

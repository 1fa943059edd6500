-- uses: export_fields
WITH records AS (
    SELECT record_id, map(list(column_name), list(typed)) AS r
    FROM export_fields
    WHERE source_table = 'churn_events' AND status = 'loaded'
    GROUP BY record_id
)
SELECT
    record_id,
    r['churn_event_id'] AS churn_event_id,
    r['account_id'] AS account_id,
    r['churn_date'] AS churn_date,
    r['reason_code'] AS reason_code,
    r['refund_amount_usd']::DOUBLE AS refund_amount_usd,
    r['preceding_upgrade_flag']::BOOLEAN AS preceding_upgrade_flag,
    r['preceding_downgrade_flag']::BOOLEAN AS preceding_downgrade_flag,
    r['is_reactivation']::BOOLEAN AS is_reactivation,
    r['feedback_text'] AS feedback_text
FROM records

WITH stripped AS (
    SELECT
        nullif(regexp_replace(COLUMNS(['churn_event_id', 'account_id', 'churn_date', 'reason_code',
                                       'feedback_text']),
                              '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''),
        refund_amount_usd, preceding_upgrade_flag, preceding_downgrade_flag, is_reactivation
    FROM (SELECT * REPLACE (coalesce(nullif(feedback_text, ''), 'no feedback') AS feedback_text) FROM churn_events)
)
SELECT
    churn_event_id,
    account_id,
    try_cast(regexp_extract(churn_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS churn_date,
    lower(reason_code) AS reason_code,
    coalesce(if(isnan(refund_amount_usd), NULL, refund_amount_usd), 0) AS refund_amount_usd,
    preceding_upgrade_flag, preceding_downgrade_flag, is_reactivation, feedback_text
FROM stripped

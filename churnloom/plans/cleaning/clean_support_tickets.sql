WITH stripped AS (
    SELECT
        nullif(regexp_replace(COLUMNS(['ticket_id', 'account_id', 'submitted_at', 'closed_at', 'priority']),
                              '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''),
        if(isnan(resolution_time_hours), NULL, resolution_time_hours) AS resolution_time_hours,
        if(isnan(satisfaction_score), NULL, satisfaction_score) AS satisfaction_score,
        first_response_time_minutes, escalation_flag
    FROM support_tickets
)
SELECT
    ticket_id,
    account_id,
    try_cast(regexp_extract(submitted_at, '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$')
             AS TIMESTAMP) AS submitted_at,
    try_cast(regexp_extract(closed_at, '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$')
             AS TIMESTAMP) AS closed_at,
    resolution_time_hours,
    lower(priority) AS priority,
    first_response_time_minutes, satisfaction_score, escalation_flag,
    coalesce(satisfaction_score, (SELECT median(satisfaction_score) FROM stripped)) AS satisfaction_score_filled,
    (satisfaction_score IS NULL)::INTEGER AS satisfaction_missing_flag
FROM stripped

-- uses: clean_support_tickets
SELECT
    time_bucket(INTERVAL 6 HOURS, submitted_at) - to_hours(hours_back) AS window_start,
    priority,
    count(*) AS ticket_count,
    count(*) FILTER (escalation_flag) AS escalated,
    avg(first_response_time_minutes) AS avg_first_response_mins
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM clean_support_tickets)
WHERE submitted_at IS NOT NULL AND priority IS NOT NULL
GROUP BY ALL

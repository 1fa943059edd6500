-- uses: clean_support_tickets
SELECT
    account_id,
    count(*) AS total_tickets,
    count(*) FILTER (escalation_flag) AS escalated_tickets,
    round_even(sum(resolution_time_hours::DECIMAL(18, 6))::DOUBLE / count(resolution_time_hours) * 100, 0) / 100
        AS avg_resolution_hours,
    round_even(sum(first_response_time_minutes)::DOUBLE / count(first_response_time_minutes) * 100, 0) / 100
        AS avg_first_response_mins,
    round_even(sum(satisfaction_score_filled::DECIMAL(18, 6))::DOUBLE / count(*) * 100, 0) / 100 AS avg_satisfaction,
    count(*) FILTER (priority = 'urgent') AS urgent_tickets,
    round_even(round_even(escalated_tickets / total_tickets * 1000, 0) / 1000 * 100, 0) / 100 AS escalation_rate
FROM clean_support_tickets
GROUP BY account_id

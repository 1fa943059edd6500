-- uses: clean_support_tickets, clean_accounts
SELECT
    plan_tier,
    CASE WHEN seats <= 10 THEN '1-10' WHEN seats <= 50 THEN '11-50' WHEN seats <= 200 THEN '51-200' ELSE '201+' END
        AS seat_band,
    count(*) AS ticket_count,
    quantile_cont(first_response_time_minutes::DOUBLE, 0.5) AS response_p50,
    quantile_cont(first_response_time_minutes::DOUBLE, 0.9) AS response_p90,
    quantile_cont(resolution_time_hours, 0.5) AS resolution_p50,
    quantile_cont(resolution_time_hours, 0.9) AS resolution_p90
FROM clean_support_tickets JOIN clean_accounts USING (account_id)
WHERE plan_tier IS NOT NULL AND seats IS NOT NULL
GROUP BY ALL

-- uses: clean_subscriptions, clean_support_tickets
WITH anniversaries AS (
    SELECT *, (start_date + to_years((2025 - year(start_date))::INTEGER))::DATE AS renewal
    FROM clean_subscriptions
    WHERE billing_frequency = 'annual' AND mrr_amount > 0 AND end_date IS NULL AND year(start_date) < 2025
)
SELECT
    account_id,
    count(*) AS due_subscriptions,
    min(renewal) AS next_renewal,
    round(coalesce(sum(arr_amount), 0), 2) AS arr_due,
    round(coalesce(sum(arr_amount) FILTER (auto_renew_flag IS NOT TRUE), 0), 2) AS arr_without_auto_renew,
    (SELECT count(DISTINCT ticket_id) FROM clean_support_tickets t
     WHERE t.account_id = a.account_id AND escalation_flag
       AND submitted_at::DATE BETWEEN DATE '2024-12-01' AND DATE '2025-02-28') AS recent_escalations
FROM anniversaries a
WHERE renewal BETWEEN DATE '2025-03-01' AND DATE '2025-05-29'
GROUP BY account_id

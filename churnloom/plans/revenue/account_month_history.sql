-- uses: account_months, month_end_payments, usage_with_account, clean_support_tickets, clean_churn_events
SELECT
    account_id,
    month_end,
    (SELECT round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 FROM month_end_payments p
     WHERE p.account_id = m.account_id AND p.month_end = m.month_end) AS mrr,
    (SELECT count(*) FROM usage_with_account u
     WHERE u.account_id = m.account_id AND last_day(usage_date) = month_end) AS usage_events,
    (SELECT count(DISTINCT feature_name) FROM usage_with_account u
     WHERE u.account_id = m.account_id AND last_day(usage_date) = month_end) AS features_used,
    (SELECT count(*) FROM clean_support_tickets t
     WHERE t.account_id = m.account_id AND last_day(submitted_at) = month_end) AS ticket_count,
    (SELECT count(*) FROM clean_churn_events e
     WHERE e.account_id = m.account_id AND last_day(churn_date) = month_end) AS churn_event_count,
    (month_end - (SELECT max(usage_date) FROM usage_with_account u
                  WHERE u.account_id = m.account_id AND usage_date <= month_end))::INTEGER AS idle_days
FROM account_months m

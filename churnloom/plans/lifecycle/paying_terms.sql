-- uses: clean_subscriptions
-- The subscriptions that pay on at least one day, with an end that is never null.
SELECT account_id, subscription_id, start_date, coalesce(end_date, DATE 'infinity') AS stop_date
FROM clean_subscriptions
WHERE mrr_amount > 0 AND start_date < stop_date

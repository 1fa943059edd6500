-- uses: usage_rows, clean_subscriptions
SELECT u.*, s.account_id FROM usage_rows u LEFT JOIN clean_subscriptions s USING (subscription_id)

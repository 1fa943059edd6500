-- The day up to which running subscriptions count their tenure.
SELECT DATE '2025-03-01' AS as_of

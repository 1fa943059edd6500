-- The columns of the five source tables, with their places and types.
WITH described AS (
    SELECT 'accounts' AS table_name, row_number() OVER () AS place, * FROM (DESCRIBE accounts)
    UNION ALL SELECT 'subscriptions', row_number() OVER (), * FROM (DESCRIBE subscriptions)
    UNION ALL SELECT 'feature_usage', row_number() OVER (), * FROM (DESCRIBE feature_usage)
    UNION ALL SELECT 'support_tickets', row_number() OVER (), * FROM (DESCRIBE support_tickets)
    UNION ALL SELECT 'churn_events', row_number() OVER (), * FROM (DESCRIBE churn_events)
)
SELECT
    table_name,
    column_name,
    place::INTEGER AS column_position,
    replace(lower(column_type), 'varchar', 'string') AS data_type,
    (count(*) OVER (PARTITION BY table_name))::INTEGER AS column_count
FROM described

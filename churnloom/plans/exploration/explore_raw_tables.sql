-- uses: source_columns
WITH contents(table_name, fields) AS (
    SELECT 'accounts', [UNPACK(COLUMNS(*)::VARCHAR)] FROM accounts
    UNION ALL SELECT 'subscriptions', [UNPACK(COLUMNS(*)::VARCHAR)] FROM subscriptions
    UNION ALL SELECT 'feature_usage', [UNPACK(COLUMNS(*)::VARCHAR)] FROM feature_usage
    UNION ALL SELECT 'support_tickets', [UNPACK(COLUMNS(*)::VARCHAR)] FROM support_tickets
    UNION ALL SELECT 'churn_events', [UNPACK(COLUMNS(*)::VARCHAR)] FROM churn_events
), cells AS (
    SELECT *, if(data_type = 'double', nullif(fields[column_position], 'nan'), fields[column_position]) AS cell
    FROM source_columns LEFT JOIN contents USING (table_name)
)
SELECT
    table_name, column_name, column_position, data_type, count(fields) AS row_count, column_count,
    count(fields) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_values
FROM cells
GROUP BY ALL

-- uses: export_fields
SELECT
    source_table,
    column_name,
    count(*) FILTER (status = 'loaded') AS loaded,
    count(*) FILTER (status = 'rejected') AS rejected,
    count(*) FILTER (status = 'skipped') AS skipped,
    loaded - count(typed) AS null_count
FROM export_fields
GROUP BY source_table, column_name

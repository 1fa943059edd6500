-- uses: export_fields
SELECT
    source_table,
    column_name,
    count(field) AS filled_values,
    CASE filled_values
        WHEN 0 THEN 'string'
        WHEN count(*) FILTER (lower(field) IN ('true', 'false')) THEN 'boolean'
        WHEN count(try_cast(regexp_extract(field, '^[+-]?\d+$') AS BIGINT)) THEN 'bigint'
        WHEN count(*) FILTER (regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    data_type AS declared_type
FROM export_fields
GROUP BY source_table, column_name, data_type

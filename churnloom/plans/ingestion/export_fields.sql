-- uses: source_columns
-- One row per exported record and declared column: the record's status, the field's text, and its typed value.
WITH split AS (
    SELECT
        record_id,
        source_table,
        csv_text,
        [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM export_records
), declared AS (
    SELECT *, arg_min(column_name, column_position) OVER (PARTITION BY table_name) AS id_column FROM source_columns
)
SELECT
    table_name AS source_table,
    column_name,
    data_type,
    record_id,
    CASE WHEN record_id IS NULL THEN NULL
         WHEN coalesce(csv_text, '') = '' OR fields[1] = id_column THEN 'skipped'
         WHEN len(fields) > column_count THEN 'rejected'
         ELSE 'loaded' END AS status,
    if(status = 'loaded' AND fields[column_position] NOT IN (
           '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
           '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'),
       fields[column_position], NULL) AS field,
    CASE data_type
        WHEN 'boolean' THEN if(lower(field) IN ('true', 'false'), field, NULL)
        WHEN 'bigint' THEN try_cast(regexp_extract(field, '^([+-]?\d+)(\.0+)?$', 1) AS BIGINT)::VARCHAR
        WHEN 'double' THEN if(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), field, NULL)
        ELSE field END AS typed
FROM declared LEFT JOIN split ON split.source_table = table_name

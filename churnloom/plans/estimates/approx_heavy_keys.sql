-- uses: foreign_keys
SELECT
    child_table AS table_name,
    regexp_replace(raw_id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS key_value,
    count(*) AS estimated_rows,
    table_rows
FROM (SELECT child_table, len(child_ids) AS table_rows, unnest(child_ids) AS raw_id FROM foreign_keys)
GROUP BY ALL
HAVING 100 * estimated_rows >= table_rows

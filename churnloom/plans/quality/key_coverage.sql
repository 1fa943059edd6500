-- uses: foreign_keys
WITH children AS (
    SELECT *, regexp_replace(raw_id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS id
    FROM (SELECT child_table, unnest(child_ids) AS raw_id FROM foreign_keys)
), parents AS (
    SELECT child_table, unnest(parent_ids) AS id, true AS is_parent FROM foreign_keys
)
SELECT
    child_table,
    parent_table,
    count(DISTINCT raw_id) AS raw_child_keys,
    count(DISTINCT id) FILTER (raw_id IS NOT NULL) AS child_keys,
    count(DISTINCT id) FILTER (is_parent) AS parent_keys,
    count(DISTINCT id) FILTER (is_parent IS NULL) AS orphan_keys,
    count(id) FILTER (is_parent IS NULL) AS orphan_rows,
    count(id) FILTER (raw_id IS NULL) AS childless_parents
FROM (SELECT child_table, parent_table FROM foreign_keys)
LEFT JOIN (FROM children FULL JOIN parents USING (child_table, id)) USING (child_table)
GROUP BY ALL

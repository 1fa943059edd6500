-- uses: foreign_keys
WITH joined AS (
    SELECT child_table, count(*) AS n
    FROM (SELECT child_table, unnest(parent_ids) AS id FROM foreign_keys)
    LEFT JOIN (SELECT child_table, unnest(child_ids) AS id FROM foreign_keys) USING (child_table, id)
    GROUP BY child_table
)
SELECT
    child_table,
    len(parent_ids) AS parent_rows,
    coalesce(n, 0) AS joined_rows,
    round_even(n / parent_rows * 100, 0) / 100 AS ratio,
    round_even(len(child_ids) / nullif(list_unique(child_ids), 0) * 100, 0) / 100 AS mean_children
FROM foreign_keys LEFT JOIN joined USING (child_table)

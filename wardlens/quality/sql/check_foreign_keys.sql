WITH orphan AS (
    FROM (${_pointers}) AS pointer
    ANTI JOIN (${_stored_values}) AS stored ON stored.table_name = parent AND stored.key = parent_key
)
SELECT table_name, column_name, 'foreign_key' AS rule, count(parent_key) AS violations
FROM (${_foreign_keys}) LEFT JOIN orphan USING (table_name, column_name)
GROUP BY ALL

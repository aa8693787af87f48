WITH stored_row AS MATERIALIZED (
    SELECT table_name, key, coalesce(bool_or(length(text) > max_length), false) AS overlong
    FROM (${_stored_values}) JOIN (${_declared_columns}) USING (table_name, place)
    GROUP BY ALL
),
pointer AS MATERIALIZED (${_pointers}),
-- A row falls if it is too long, or if it points to a row that is missing or has fallen.
fallen AS (
    WITH RECURSIVE falling (table_name, key) AS (
        (
            SELECT table_name, key FROM stored_row WHERE overlong
            UNION
            SELECT pointer.table_name, pointer.key
            FROM pointer ANTI JOIN stored_row ON stored_row.table_name = parent AND stored_row.key = parent_key
        )
        UNION
        SELECT pointer.table_name, pointer.key
        FROM pointer JOIN falling ON falling.table_name = parent AND falling.key = parent_key
    )
    SELECT *, true AS rejected FROM falling
)
SELECT
    table_name,
    count(key) AS rows_read,
    count(key) - count(rejected) AS rows_stored,
    count(*) FILTER (overlong) AS too_long,
    count(*) FILTER (rejected AND NOT overlong) AS orphaned
FROM (SELECT DISTINCT table_name FROM (${_declared_columns}))
LEFT JOIN stored_row USING (table_name)
LEFT JOIN fallen USING (table_name, key)
GROUP BY table_name

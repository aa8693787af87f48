WITH insertion AS (
    SELECT DISTINCT change_id, target_table, trim(row_values[1], ' ') AS bare
    FROM change_feed
    WHERE op = 'I' AND target_table NOT IN ('department', 'medication', 'lab_test')
),
key_use AS (
    SELECT table_name, key, count(*) AS uses
    FROM (
        SELECT table_name, key FROM (${_stored_values}) WHERE place = 1
        UNION ALL
        SELECT target_table, if(bare SIMILAR TO '[+-]?[0-9]+', try_cast(bare AS BIGINT), NULL) FROM insertion
    )
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    unnest(['null_key', 'repeated_key']) AS rule,
    unnest([coalesce(sum(uses) FILTER (key IS NULL), 0)::BIGINT, count(key) FILTER (uses > 1)]) AS violations
FROM (${_declared_columns}) LEFT JOIN key_use USING (table_name)
WHERE place = 1
GROUP BY table_name, column_name

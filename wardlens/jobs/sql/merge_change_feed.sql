WITH stored AS (SELECT table_name, key FROM (${_stored_values}) WHERE place = 1),
deciding AS (SELECT target_table AS table_name, key, op FROM (${_deciding_changes})),
fate AS (SELECT table_name, stored.key AS old_key, op FROM stored FULL JOIN deciding USING (table_name, key))
SELECT
    table_name,
    (SELECT count(old_key) FROM fate WHERE table_name = target.table_name) AS rows_before,
    (SELECT count(*) FROM fate WHERE table_name = target.table_name AND op IS DISTINCT FROM 'D') AS rows_after,
    (SELECT count(*) FROM (${conform_change_feed}) WHERE target_table = table_name AND verdict <> 'ok') AS quarantined
FROM (${_declared_columns}) AS target
WHERE place = 1 AND table_name NOT IN ('department', 'medication', 'lab_test')

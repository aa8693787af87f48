WITH unfit AS (SELECT change_id, arg_min(column_name, place) AS first_unfit FROM (${_unfit_values}) GROUP BY change_id)
SELECT
    change_id,
    target_table,
    CASE
        WHEN width IS NULL OR target_table IN ('department', 'medication', 'lab_test') THEN 'unknown_table'
        WHEN (op IN ('I', 'U', 'D')) IS NOT TRUE THEN 'bad_op'
        WHEN len(row_values) IS DISTINCT FROM width THEN 'wrong_width'
        WHEN first_unfit IS NOT NULL THEN 'bad_value'
        WHEN coalesce(trim(row_values[1], ' '), '') = '' THEN 'null_key'
        ELSE 'ok'
    END AS verdict,
    if(verdict = 'bad_value', first_unfit, NULL) AS bad_column
FROM (SELECT DISTINCT * FROM change_feed)
LEFT JOIN (${_declared_columns}) ON table_name = target_table AND place = 1
LEFT JOIN unfit USING (change_id)

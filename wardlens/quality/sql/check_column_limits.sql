SELECT
    table_name,
    column_name,
    if(max_length IS NULL, 'type', 'max_length') AS rule,
    (
        SELECT count(*) FROM (${_stored_values})
        WHERE table_name = wanted.table_name AND place = wanted.place AND length(text) > wanted.max_length
    ) + (
        SELECT count(*) FROM (${_unfit_values}) WHERE table_name = wanted.table_name AND place = wanted.place
    ) AS violations
FROM (${_declared_columns}) AS wanted

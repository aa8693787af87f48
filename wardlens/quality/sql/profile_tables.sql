SELECT
    table_name,
    column_name,
    count(key) AS row_count,
    count(key) - count(text) AS null_count,
    max(if(declared.max_length IS NULL, NULL, length(text)))::INT AS max_length
FROM (${_declared_columns}) AS declared LEFT JOIN (${_stored_values}) USING (table_name, place)
GROUP BY table_name, column_name

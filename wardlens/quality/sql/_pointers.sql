SELECT table_name, key, column_name, parent, try_cast(text AS BIGINT) AS parent_key
FROM (${_stored_values}) JOIN (${_foreign_keys}) USING (table_name, place)
WHERE text IS NOT NULL

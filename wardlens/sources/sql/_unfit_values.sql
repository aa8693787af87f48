-- The values that do not fit their column, in the changes that have one value per column.
SELECT change_id, table_name, place, column_name
FROM (
    SELECT *, row_values[place] AS text, trim(row_values[place], ' ') AS bare
    FROM (SELECT DISTINCT * FROM change_feed), (${_declared_columns})
    WHERE target_table = table_name AND len(row_values) = width
)
WHERE text IS NOT NULL AND CASE
    WHEN max_length IS NOT NULL THEN length(text) <= max_length
    WHEN bare = '' THEN true
    WHEN holds = 'id' THEN bare SIMILAR TO '[+-]?[0-9]+' AND try_cast(bare AS BIGINT) IS NOT NULL
    WHEN holds = 'int' THEN bare SIMILAR TO '[+-]?[0-9]+' AND try_cast(bare AS INT) IS NOT NULL
    WHEN holds = 'price' THEN bare SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?' AND abs(try_cast(bare AS DECIMAL(18, 2))) < 1e8
    WHEN holds = 'amount' THEN bare SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?' AND abs(try_cast(bare AS DECIMAL(18, 2))) < 1e10
    WHEN holds = 'day' THEN length(bare) = 10 AND try_cast(bare AS DATE)::TEXT = bare
    WHEN holds = 'time' THEN length(bare) = 19 AND try_cast(bare AS TIMESTAMP)::TEXT = bare
END IS NOT TRUE

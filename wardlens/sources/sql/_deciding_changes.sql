-- For each changed row, its well-formed change with the highest id.
SELECT target_table, op, try_cast(row_values[1] AS BIGINT) AS key, row_values AS cells
FROM change_feed
WHERE change_id IN (SELECT change_id FROM (${conform_change_feed}) WHERE verdict = 'ok')
QUALIFY row_number() OVER (PARTITION BY target_table, key ORDER BY change_id DESC) = 1

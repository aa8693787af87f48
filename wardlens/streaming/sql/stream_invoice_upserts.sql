WITH deciding AS (FROM (${_deciding_changes}) WHERE target_table = 'invoice')
SELECT * FROM invoice WHERE invoice_id NOT IN (SELECT key FROM deciding)
UNION ALL
SELECT
    key,
    try_cast(cells[2] AS BIGINT),
    try_cast(cells[3] AS DATE),
    try_cast(cells[4] AS DECIMAL(12, 2)),
    try_cast(cells[5] AS DECIMAL(12, 2)),
    cells[6]
FROM deciding
WHERE op <> 'D'

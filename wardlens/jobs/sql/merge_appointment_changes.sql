WITH deciding AS (FROM (${_deciding_changes}) WHERE target_table = 'appointment')
SELECT * FROM appointment WHERE appointment_id NOT IN (SELECT key FROM deciding)
UNION ALL
SELECT
    key,
    try_cast(cells[2] AS BIGINT),
    try_cast(cells[3] AS BIGINT),
    try_cast(cells[4] AS TIMESTAMP),
    cells[5],
    cells[6],
    try_cast(cells[7] AS TIMESTAMP)
FROM deciding
WHERE op <> 'D'

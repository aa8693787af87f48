SELECT
    room_id,
    discharge_date AS last_discharge,
    format('{} days', DATE '2025-06-15' - CAST(discharge_date AS DATE)) AS room_empty
FROM admission
WHERE status = 'Discharged'
QUALIFY row_number() OVER (PARTITION BY room_id ORDER BY discharge_date DESC NULLS LAST) = 1
ORDER BY room_id NULLS LAST

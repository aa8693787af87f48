SELECT
    admission.*,
    date_diff('day', CAST(admit_date AS DATE), DATE '2025-06-15')::INT AS days_admitted,
    room_number,
    ward
FROM admission
LEFT JOIN room ON room.room_id = admission.room_id
WHERE discharge_date IS NULL AND admit_date >= '2025-03-15'

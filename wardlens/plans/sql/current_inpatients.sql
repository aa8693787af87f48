SELECT *, date_diff('day', CAST(admit_date AS DATE), DATE '2025-06-15')::INT AS days_admitted
FROM admission
WHERE status = 'Admitted' AND admit_date >= '2025-03-15'

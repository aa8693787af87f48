SELECT
    *,
    CASE
        WHEN dob <= DATE '2025-06-15' THEN 2025 - year(dob) - (strftime(dob, '%m-%d') > '06-15')::INT
        ELSE 2025 - year(dob) + (strftime(dob, '%m-%d') < '06-15')::INT
    END::INT AS age
FROM patient

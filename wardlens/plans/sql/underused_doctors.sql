SELECT *
FROM (
    SELECT
        doctor_id,
        first_name || ' ' || last_name AS doctor_name,
        2024 AS "year",
        (
            SELECT count(*) FROM appointment WHERE doctor_id = doctor.doctor_id AND year(appt_datetime) = 2024
        ) AS no_of_appt
    FROM doctor
)
WHERE no_of_appt BETWEEN 1 AND 12
ORDER BY doctor_id

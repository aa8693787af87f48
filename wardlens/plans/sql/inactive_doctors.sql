SELECT doctor_id, first_name || ' ' || last_name AS doctor_name
FROM doctor
WHERE NOT EXISTS (FROM appointment WHERE doctor_id = doctor.doctor_id AND year(appt_datetime) = 2024)
ORDER BY doctor_id

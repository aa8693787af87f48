SELECT
    doctor_id,
    coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS name,
    (SELECT count(*) FROM appointment WHERE doctor_id = doctor.doctor_id) AS no_of_appointments
FROM doctor
ORDER BY no_of_appointments DESC, doctor_id
LIMIT 10

SELECT patient.patient_id, first_name || ' ' || last_name AS patient_name, count(doctor_id) AS dist_dr
FROM patient, (SELECT DISTINCT patient_id, doctor_id FROM appointment WHERE year(appt_datetime) = 2024) AS met
WHERE met.patient_id = patient.patient_id
GROUP BY ALL

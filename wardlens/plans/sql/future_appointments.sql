SELECT visit.patient_id, visit.* EXCLUDE (patient_id, doctor_id, created_at)
FROM appointment AS visit
WHERE date_diff('day', DATE '2025-06-15', appt_datetime::DATE) >= 30
ORDER BY appt_datetime, appointment_id

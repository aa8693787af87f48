SELECT visit.patient_id, visit.* EXCLUDE (patient_id, doctor_id, created_at)
FROM appointment AS visit
WHERE patient_id IS NOT NULL AND date_diff('day', DATE '2025-06-15', appt_datetime::DATE) BETWEEN 0 AND 29
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY appt_datetime DESC, appointment_id DESC) = 1
ORDER BY appt_datetime, appointment_id

SELECT appointment_id, patient_id, doctor_id, appt_datetime, reason, status, created_at FROM appointment

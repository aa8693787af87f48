SELECT
    doctor_id,
    first_name || ' ' || last_name AS doctor_name,
    (
        SELECT list_string_agg(list(patient_id ORDER BY appt_datetime DESC NULLS FIRST, appointment_id DESC)[:5])
        FROM appointment
        WHERE doctor_id = doctor.doctor_id
    ) AS recent_appointments
FROM doctor
ORDER BY doctor_id

SELECT *, cancelled_appointments / nullif(completed_appointments, 0) AS cancellation_ratio
FROM (
    SELECT
        doctor_id,
        concat_ws(' ', first_name, last_name) AS doctor_name,
        (
            SELECT count(*) FROM appointment WHERE doctor_id = doctor.doctor_id AND status = 'Completed'
        ) AS completed_appointments,
        (
            SELECT count(*) FROM appointment WHERE doctor_id = doctor.doctor_id AND status = 'Cancelled'
        ) AS cancelled_appointments
    FROM doctor
)
ORDER BY doctor_id

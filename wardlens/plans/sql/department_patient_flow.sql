WITH visit AS (
    SELECT
        patient_id,
        dept_id,
        appt_datetime::DATE AS day,
        row_number() OVER (PARTITION BY patient_id ORDER BY appt_datetime, appointment_id) AS place
    FROM appointment, doctor
    WHERE appointment.doctor_id = doctor.doctor_id
        AND status = 'Completed'
        AND appt_datetime IS NOT NULL
        AND dept_id IS NOT NULL
)
SELECT
    earlier.dept_id AS from_dept_id,
    later.dept_id AS to_dept_id,
    count(*) AS moves,
    count(DISTINCT later.patient_id) AS patients,
    avg(later.day - earlier.day) AS avg_days
FROM visit AS earlier, visit AS later
WHERE earlier.patient_id = later.patient_id AND earlier.place + 1 = later.place
GROUP BY ALL

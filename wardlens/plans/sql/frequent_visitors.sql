SELECT *, no_of_appointments + no_of_admissions AS total_visit
FROM (
    SELECT
        patient_id,
        concat_ws(' ', first_name, last_name) AS name,
        (
            SELECT count(*) FROM appointment
            WHERE patient_id = patient.patient_id AND appt_datetime BETWEEN '2024-01-01' AND '2025-01-01'
        ) AS no_of_appointments,
        (
            SELECT count(*) FROM admission
            WHERE patient_id = patient.patient_id AND admit_date BETWEEN '2024-01-01' AND '2025-01-01'
        ) AS no_of_admissions
    FROM patient
)
WHERE total_visit >= 3
ORDER BY patient_id

SELECT
    patient_id,
    concat_ws(' ', first_name, last_name) AS doctor_name,
    (
        SELECT coalesce(sum(total_amount) - sum(paid_amount), 0) FROM invoice
        WHERE patient_id = patient.patient_id AND total_amount IS NOT NULL AND paid_amount IS NOT NULL
    )::DECIMAL(22, 2) AS total_due
FROM patient
ORDER BY total_due DESC, patient_id

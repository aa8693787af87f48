SELECT
    patient.patient_id,
    concat_ws(' ', first_name, last_name) AS patient_name,
    (sum(total_amount) - coalesce(sum(paid_amount), 0))::DECIMAL(22, 2) AS total_due
FROM patient, invoice
WHERE invoice.patient_id = patient.patient_id AND total_amount IS NOT NULL
GROUP BY ALL
HAVING total_due > 0
ORDER BY total_due DESC, patient.patient_id

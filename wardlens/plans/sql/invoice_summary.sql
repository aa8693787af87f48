SELECT
    invoice_id,
    patient.patient_id,
    concat_ws(' ', first_name, last_name) AS patient_name,
    invoice.* EXCLUDE (invoice_id, patient_id),
    (total_amount - paid_amount)::DECIMAL(22, 2) AS remain_amount
FROM invoice, patient
WHERE invoice_id = 123 AND invoice.patient_id = patient.patient_id

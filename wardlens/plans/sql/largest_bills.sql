SELECT
    patient_id,
    concat_ws(' ', first_name, last_name) AS patient_name,
    (
        SELECT coalesce(sum(total_amount), 0) FROM invoice WHERE patient_id = patient.patient_id
    )::DECIMAL(22, 2) AS total_billing_amount,
    (
        SELECT count(*) FROM invoice, invoice_line
        WHERE patient_id = patient.patient_id AND invoice.invoice_id = invoice_line.invoice_id
    ) AS no_of_invoice_line
FROM patient
ORDER BY total_billing_amount DESC, patient_id
LIMIT 50

SELECT
    patient.patient_id,
    first_name || ' ' || last_name AS patient_name,
    newest.invoice_date AS last_invoice_date,
    newest.total_amount
FROM (
    FROM invoice
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY invoice_date DESC NULLS LAST, invoice_id DESC) = 1
) AS newest
RIGHT JOIN patient ON patient.patient_id = newest.patient_id
ORDER BY patient.patient_id

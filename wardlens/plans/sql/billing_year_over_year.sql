SELECT
    patient_id,
    first_name || ' ' || last_name AS patient_name,
    (
        SELECT coalesce(sum(total_amount), 0) FROM invoice
        WHERE patient_id = patient.patient_id AND year(invoice_date) = 2024
    )::DECIMAL(22, 2) AS previous_year_bill,
    (
        SELECT coalesce(sum(total_amount), 0) FROM invoice
        WHERE patient_id = patient.patient_id AND year(invoice_date) = 2025
    )::DECIMAL(22, 2) AS current_year_bill
FROM patient
ORDER BY patient_id

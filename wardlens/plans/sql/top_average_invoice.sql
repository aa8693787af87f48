SELECT
    patient.patient_id,
    first_name || ' ' || last_name AS patient_name,
    ${_mean_of_cents} AS avg_inv_amount,
    count(*) AS no_invoice
FROM patient, (SELECT patient_id, (total_amount * 100)::HUGEINT AS cents FROM invoice) AS bill
WHERE bill.patient_id = patient.patient_id
GROUP BY patient.patient_id, patient_name
HAVING no_invoice > 1
ORDER BY avg_inv_amount DESC NULLS FIRST, patient.patient_id
LIMIT 10

SELECT
    patient_id,
    first_name || ' ' || last_name AS patient_name,
    (SELECT count(*) FROM appointment WHERE patient_id = patient.patient_id) AS appointments,
    (SELECT count(*) FROM admission WHERE patient_id = patient.patient_id) AS admissions,
    (SELECT count(*) FROM prescription WHERE patient_id = patient.patient_id) AS prescriptions,
    (SELECT count(*) FROM lab_result WHERE patient_id = patient.patient_id) AS lab_results,
    (SELECT count(*) FROM invoice WHERE patient_id = patient.patient_id) AS invoices,
    greatest(
        (
            SELECT max(appt_datetime) FROM appointment
            WHERE patient_id = patient.patient_id AND appt_datetime < '2025-06-16'
        ),
        (SELECT max(admit_date) FROM admission WHERE patient_id = patient.patient_id AND admit_date < '2025-06-16')
    ) AS last_encounter,
    (
        SELECT coalesce(sum(total_amount), 0) FROM invoice WHERE patient_id = patient.patient_id
    )::DECIMAL(22, 2) AS total_billed,
    (
        SELECT coalesce(sum(total_amount - coalesce(paid_amount, 0)), 0) FROM invoice
        WHERE patient_id = patient.patient_id
    )::DECIMAL(22, 2) AS total_due
FROM patient

SELECT
    admission_id,
    patient_id,
    discharge_date,
    (
        SELECT coalesce(sum(unit_cost), 0) FROM treatment WHERE admission_id = admission.admission_id
    )::DECIMAL(22, 2) AS treatment_cost
FROM admission
WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL AND discharge_date < '2025-05-17' AND NOT EXISTS (
    FROM invoice
    WHERE patient_id = admission.patient_id AND invoice_date BETWEEN admit_date::DATE AND discharge_date::DATE + 30
)

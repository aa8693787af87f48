SELECT
    patient.patient_id,
    first_name || ' ' || last_name AS patient_name,
    admission.admission_id,
    sum(unit_cost)::DECIMAL(22, 2) AS total_treatment_cost
FROM treatment, admission, patient
WHERE treatment.admission_id = admission.admission_id AND admission.patient_id = patient.patient_id
GROUP BY ALL

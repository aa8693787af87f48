SELECT admission_id, patient.patient_id, first_name || ' ' || last_name AS patient_name
FROM admission, patient
WHERE admission.patient_id = patient.patient_id AND admission_id IN (
    SELECT admission_id FROM treatment WHERE contains(lower(description), 'x-ray')
    INTERSECT
    SELECT admission_id FROM treatment WHERE contains(lower(description), 'surgery')
)
ORDER BY patient.patient_id, admission_id

SELECT
    patient.patient_id,
    first_name || ' ' || last_name AS patient_name,
    lab_result.* EXCLUDE (patient_id, ordered_by)
        REPLACE (CAST(sample_taken AS DATE) AS sample_taken, CAST(result_date AS DATE) AS result_date)
FROM lab_result, patient
WHERE lab_result.patient_id = patient.patient_id
ORDER BY patient.patient_id, lab_result_id

SELECT patient_id, concat_ws(' ', first_name, last_name) AS patient_name
FROM patient
WHERE NOT EXISTS (FROM invoice WHERE patient_id = patient.patient_id)

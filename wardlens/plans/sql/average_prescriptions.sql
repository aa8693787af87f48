SELECT count(*) / nullif(count(DISTINCT patient_id), 0) AS avg_no_of_prescription
FROM prescription
WHERE patient_id IN (SELECT patient_id FROM patient)

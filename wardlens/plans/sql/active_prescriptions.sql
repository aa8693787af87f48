SELECT patient.patient_id, first_name || ' ' || last_name AS patient_name, med_id, dosage, freq, notes
FROM prescription, patient
WHERE prescription.patient_id = patient.patient_id AND start_date <= '2025-06-15' AND end_date >= '2025-06-15'
ORDER BY patient.patient_id, prescription_id

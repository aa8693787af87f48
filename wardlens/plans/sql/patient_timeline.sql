WITH happenings (patient_id, event_time, precedence, event_type, source_id) AS (
    SELECT patient_id, appt_datetime, 1, 'appointment', appointment_id FROM appointment
    UNION ALL SELECT patient_id, admit_date, 2, 'admission', admission_id FROM admission
    UNION ALL SELECT patient_id, performed_on, 3, 'treatment', treatment_id FROM (${_treatment_owners})
    UNION ALL SELECT patient_id, sample_taken, 4, 'lab_result', lab_result_id FROM lab_result
    UNION ALL SELECT patient_id, start_date::TIMESTAMP, 5, 'prescription', prescription_id FROM prescription
    UNION ALL SELECT patient_id, discharge_date, 6, 'discharge', admission_id FROM admission
)
SELECT
    patient_id,
    row_number() OVER (PARTITION BY patient_id ORDER BY event_time, precedence, source_id) AS event_no,
    event_time,
    event_type,
    source_id
FROM happenings
WHERE event_time IS NOT NULL AND patient_id IN (SELECT patient_id FROM patient)

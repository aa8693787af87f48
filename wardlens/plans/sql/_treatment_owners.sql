SELECT
    treatment.*,
    coalesce(admission.patient_id, appointment.patient_id) AS patient_id,
    coalesce(admission.doctor_id, appointment.doctor_id) AS doctor_id
FROM treatment
LEFT JOIN admission ON admission.admission_id = treatment.admission_id
LEFT JOIN appointment ON appointment.appointment_id = treatment.appointment_id

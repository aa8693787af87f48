SELECT
    patient.patient_id,
    first_name || ' ' || last_name AS patient_name,
    CAST(earlier.admit_date AS DATE) AS admit_date,
    CAST(earlier.discharge_date AS DATE) AS discharge_date,
    CAST(later.admit_date AS DATE) AS next_admit_date,
    (CAST(later.admit_date AS DATE) - CAST(earlier.discharge_date AS DATE))::INT AS gaps_between_next_admit
FROM stay AS earlier, stay AS later, patient
WHERE earlier.patient_id = patient.patient_id
    AND later.patient_id = patient.patient_id
    AND later.place = earlier.place + 1

SELECT
    stay.admission_id,
    stay.patient_id,
    stay.admit_date,
    earlier.admission_id AS prior_admission_id,
    (stay.admit_date::DATE - earlier.discharge_date::DATE)::INT AS gap_days
FROM admission AS stay, admission AS earlier
WHERE earlier.patient_id = stay.patient_id
    AND earlier.admit_date < stay.admit_date
    AND earlier.discharge_date <= stay.admit_date
QUALIFY gap_days < 30
    AND row_number() OVER (
        PARTITION BY stay.admission_id ORDER BY earlier.discharge_date DESC, earlier.admission_id DESC
    ) = 1

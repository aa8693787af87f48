SELECT
    stay.admission_id,
    stay.patient_id,
    stay.admit_date,
    first(
        earlier.admission_id ORDER BY earlier.discharge_date DESC NULLS FIRST, earlier.admission_id DESC
    ) AS running_admission_id
FROM admission AS stay, admission AS earlier
WHERE earlier.patient_id = stay.patient_id
    AND earlier.admit_date <= stay.admit_date
    AND (earlier.admit_date < stay.admit_date OR earlier.admission_id < stay.admission_id)
    AND coalesce(earlier.discharge_date, 'infinity') > stay.admit_date
GROUP BY ALL

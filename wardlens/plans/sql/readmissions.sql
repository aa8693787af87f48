WITH stay AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY admit_date, admission_id) AS place
    FROM admission
    WHERE admit_date IS NOT NULL AND discharge_date IS NOT NULL
)
${_successive_stays}
    AND gaps_between_next_admit <= 29
ORDER BY patient.patient_id, CAST(earlier.admit_date AS DATE), later.admission_id

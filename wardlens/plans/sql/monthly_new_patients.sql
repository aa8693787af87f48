SELECT date_trunc('month', moment)::DATE AS month_start, count(*) AS new_patients
FROM (
    SELECT moment
    FROM (
        SELECT patient_id, appt_datetime AS moment FROM appointment
        UNION
        SELECT patient_id, admit_date FROM admission
    )
    WHERE patient_id IS NOT NULL AND moment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY moment) = 1
)
GROUP BY ALL

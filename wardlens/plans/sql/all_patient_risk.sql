SELECT
    *,
    CASE coalesce(age > 64, false)::INT + (add_cnt > 1)::INT
        WHEN 2 THEN 'Very High'
        WHEN 1 THEN 'High'
        ELSE if(age > 44, 'Medium', 'Normal')
    END AS risk_label
FROM (
    SELECT
        patient_id,
        first_name || ' ' || last_name AS patient_name,
        age,
        (SELECT count(*) FROM admission WHERE patient_id = aged.patient_id) AS add_cnt
    FROM (${_patient_ages}) AS aged
)

SELECT *
FROM (${patient_lab_results})
WHERE lab_result_id IN (
    SELECT first(lab_result_id ORDER BY result_date DESC NULLS LAST, lab_result_id DESC)
    FROM lab_result
    GROUP BY patient_id
)
ORDER BY patient_id

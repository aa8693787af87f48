SELECT * EXCLUDE (lab_result_id)
FROM (${_results_of_test})
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY result_date DESC NULLS LAST, lab_result_id DESC) = 1
ORDER BY result_date DESC NULLS LAST, patient_id

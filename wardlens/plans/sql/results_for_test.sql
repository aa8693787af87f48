SELECT * EXCLUDE (lab_result_id)
FROM (${_results_of_test})
QUALIFY row_number() OVER (
    PARTITION BY patient_id, lab_test_id, result_value, units ORDER BY result_date DESC NULLS LAST
) = 1
ORDER BY result_date DESC NULLS FIRST, patient_id, lab_test_id, result_value NULLS FIRST, units NULLS FIRST

SELECT
    patient.patient_id,
    first_name || ' ' || last_name AS patient_name,
    lab_test_id,
    test_code,
    result_value,
    units,
    result_date,
    lab_result_id
FROM lab_result, patient, master_list
WHERE lab_result.patient_id = patient.patient_id
    AND entry_id = lab_test_id
    AND kind = 'lab_test'
    AND test_code = 'LT-102'

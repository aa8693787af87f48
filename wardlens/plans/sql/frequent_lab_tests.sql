SELECT lab_test_id, test_code, count(*) AS no_of_lab_tests
FROM lab_result, master_list
WHERE kind = 'lab_test' AND entry_id = lab_test_id
GROUP BY ALL
HAVING no_of_lab_tests >= 1000
ORDER BY lab_test_id

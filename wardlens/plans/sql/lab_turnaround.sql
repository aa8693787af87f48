SELECT
    lab_test_id,
    test_code,
    count(*) AS results,
    list(hours ORDER BY hours)[(count(*) + 1) // 2] AS p50_hours,
    list(hours ORDER BY hours)[(9 * count(*) + 9) // 10] AS p90_hours
FROM (SELECT *, (epoch_us(result_date) - epoch_us(sample_taken)) // 3600000000 AS hours FROM lab_result), master_list
WHERE kind = 'lab_test' AND entry_id = lab_test_id AND sample_taken <= result_date
GROUP BY lab_test_id, test_code

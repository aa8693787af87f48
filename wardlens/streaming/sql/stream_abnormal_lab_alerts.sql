-- With every number replaced by a mark, a text shows its form.
WITH result AS (
    SELECT
        *,
        regexp_replace(result_value, ' *-?[0-9]{1,18}(\.[0-9]{1,18})? *', '0') AS value_form,
        regexp_replace(normal_range, ' *[0-9]{1,18}(\.[0-9]{1,18})? *', '0', 'g') AS range_form,
        try_cast(result_value AS DECIMAL(36, 18)) AS value,
        try_cast(regexp_extract_all(normal_range, '[0-9.]+') AS DECIMAL(36, 18)[]) AS bounds
    FROM lab_result, master_list
    WHERE kind = 'lab_test' AND entry_id = lab_test_id
)
SELECT
    lab_result_id,
    patient_id,
    lab_test_id,
    result_value,
    normal_range,
    result_date,
    CASE
        WHEN range_form = '0-0' AND value < bounds[1] OR range_form = '>0' AND value <= bounds[1] THEN 'low'
        WHEN range_form = '0-0' AND value > bounds[2] OR range_form = '<0' AND value >= bounds[1] THEN 'high'
    END AS flag
FROM result
WHERE value_form = '0' AND flag IS NOT NULL

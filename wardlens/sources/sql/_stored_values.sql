-- Every value of the 13 tables as text, with the key of its row.
SELECT table_name, cells[1]::BIGINT AS key, generate_subscripts(cells, 1) AS place, unnest(cells) AS text
FROM (
    SELECT
        kind AS table_name,
        CASE kind
            WHEN 'department' THEN [entry_id::TEXT, entry_name, dept_floor, phone_ext]
            WHEN 'medication' THEN [entry_id::TEXT, entry_name, med_form, strength, unit_price::TEXT]
            WHEN 'lab_test' THEN [entry_id::TEXT, test_code, entry_name, normal_range, test_cost::TEXT]
        END AS cells
    FROM master_list
    UNION ALL SELECT 'doctor', [UNPACK(COLUMNS(*)::TEXT)] FROM doctor
    UNION ALL SELECT 'patient', [UNPACK(COLUMNS(*)::TEXT)] FROM patient
    UNION ALL SELECT 'room', [UNPACK(COLUMNS(*)::TEXT)] FROM room
    UNION ALL SELECT 'appointment', [UNPACK(COLUMNS(*)::TEXT)] FROM appointment
    UNION ALL SELECT 'admission', [UNPACK(COLUMNS(*)::TEXT)] FROM admission
    UNION ALL SELECT 'treatment', [UNPACK(COLUMNS(*)::TEXT)] FROM treatment
    UNION ALL SELECT 'prescription', [UNPACK(COLUMNS(*)::TEXT)] FROM prescription
    UNION ALL SELECT 'lab_result', [UNPACK(COLUMNS(*)::TEXT)] FROM lab_result
    UNION ALL SELECT 'invoice', [UNPACK(COLUMNS(*)::TEXT)] FROM invoice
    UNION ALL SELECT 'invoice_line', [UNPACK(COLUMNS(*)::TEXT)] FROM invoice_line
)

-- Each column with its type or, for a string, its length limit.
SELECT
    table_name,
    len(columns) AS width,
    generate_subscripts(columns, 1) AS place,
    split_part(unnest(columns), ' ', 1) AS column_name,
    split_part(unnest(columns), ' ', 2) AS holds,
    try_cast(split_part(unnest(columns), ' ', 2) AS INT) AS max_length
FROM (VALUES
    ('department', ['dept_id id', 'name 100', 'floor 10', 'phone_ext 10']),
    ('doctor', ['doctor_id id', 'first_name 50', 'last_name 50', 'dept_id id', 'specialization 100', 'phone 20',
        'email 150', 'hire_date day']),
    ('patient', ['patient_id id', 'first_name 50', 'last_name 50', 'gender 10', 'dob day', 'phone 20', 'email 150',
        'address 255', 'blood_group 10', 'primary_insurance 100']),
    ('room', ['room_id id', 'room_number 20', 'ward 50', 'bed_count int', 'daily_charge price']),
    ('appointment', ['appointment_id id', 'patient_id id', 'doctor_id id', 'appt_datetime time', 'reason 255',
        'status 50', 'created_at time']),
    ('admission', ['admission_id id', 'patient_id id', 'admit_date time', 'discharge_date time', 'doctor_id id',
        'room_id id', 'admit_reason 255', 'status 50']),
    ('treatment', ['treatment_id id', 'admission_id id', 'appointment_id id', 'treatment_code 20', 'description 255',
        'unit_cost price', 'performed_on time']),
    ('medication', ['med_id id', 'name 150', 'form 50', 'strength 50', 'unit_price price']),
    ('prescription', ['prescription_id id', 'patient_id id', 'doctor_id id', 'med_id id', 'dosage 100', 'freq 100',
        'start_date day', 'end_date day', 'notes 255']),
    ('lab_test', ['lab_test_id id', 'test_code 30', 'name 150', 'normal_range 100', 'cost price']),
    ('lab_result', ['lab_result_id id', 'patient_id id', 'lab_test_id id', 'ordered_by id', 'sample_taken time',
        'result_value 100', 'units 50', 'result_date time']),
    ('invoice', ['invoice_id id', 'patient_id id', 'invoice_date day', 'total_amount amount', 'paid_amount amount',
        'status 50']),
    ('invoice_line', ['invoice_line_id id', 'invoice_id id', 'item_desc 255', 'quantity int', 'unit_price price'])
) AS declared (table_name, columns)

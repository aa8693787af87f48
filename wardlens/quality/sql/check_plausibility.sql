SELECT * FROM (
    SELECT 'patient', 'dob', 'in_the_future', count(*)
    FROM patient WHERE dob > '2025-06-15'
    UNION ALL SELECT 'appointment', 'created_at', 'after_the_visit', count(*)
    FROM appointment WHERE appt_datetime < created_at
    UNION ALL SELECT 'admission', 'discharge_date', 'before_admission', count(*)
    FROM admission WHERE admit_date > discharge_date
    UNION ALL SELECT 'admission', 'status', 'admitted_with_discharge', count(discharge_date)
    FROM admission WHERE status = 'Admitted'
    UNION ALL SELECT 'admission', 'status', 'discharged_without_date', count(*) - count(discharge_date)
    FROM admission WHERE status = 'Discharged'
    UNION ALL SELECT 'prescription', 'end_date', 'before_start', count(*)
    FROM prescription WHERE start_date > end_date
    UNION ALL SELECT 'lab_result', 'result_date', 'before_sample', count(*)
    FROM lab_result WHERE sample_taken > result_date
    UNION ALL SELECT 'invoice', 'paid_amount', 'above_total', count(*)
    FROM invoice WHERE total_amount < paid_amount AND paid_amount > 0
) AS checked (table_name, column_name, rule, violations)

SELECT * FROM (
    SELECT 'active_prescriptions', count(*) FROM (${active_prescriptions})
    UNION ALL SELECT 'admitted_patient_risk', count(*) FROM (${admitted_patient_risk})
    UNION ALL SELECT 'appointment_gaps', count(*) FROM (${appointment_gaps})
    UNION ALL SELECT 'appointment_time_slots', count(*) FROM (${appointment_time_slots})
    UNION ALL SELECT 'available_beds', count(*) FROM (${available_beds})
    UNION ALL SELECT 'average_admission_cost', count(*) FROM (${average_admission_cost})
    UNION ALL SELECT 'average_appointment_gap', count(*) FROM (${average_appointment_gap})
    UNION ALL SELECT 'average_line_price', count(*) FROM (${average_line_price})
    UNION ALL SELECT 'average_prescriptions', count(*) FROM (${average_prescriptions})
    UNION ALL SELECT 'bed_occupancy', count(*) FROM (${bed_occupancy})
    UNION ALL SELECT 'billing_year_over_year', count(*) FROM (${billing_year_over_year})
    UNION ALL SELECT 'common_treatments', count(*) FROM (${common_treatments})
    UNION ALL SELECT 'complex_admissions', count(*) FROM (${complex_admissions})
    UNION ALL SELECT 'costliest_admissions', count(*) FROM (${costliest_admissions})
    UNION ALL SELECT 'current_inpatients', count(*) FROM (${current_inpatients})
    UNION ALL SELECT 'department_daily_pivot', count(*) FROM (${department_daily_pivot})
    UNION ALL SELECT 'distinct_doctors_seen', count(*) FROM (${distinct_doctors_seen})
    UNION ALL SELECT 'doctor_cancellation_ratio', count(*) FROM (${doctor_cancellation_ratio})
    UNION ALL SELECT 'doctor_no_show_rate', count(*) FROM (${doctor_no_show_rate})
    UNION ALL SELECT 'doctor_rank_in_department', count(*) FROM (${doctor_rank_in_department})
    UNION ALL SELECT 'doctor_recent_appointments', count(*) FROM (${doctor_recent_appointments})
    UNION ALL SELECT 'duplicate_patients', count(*) FROM (${duplicate_patients})
    UNION ALL SELECT 'frequent_lab_tests', count(*) FROM (${frequent_lab_tests})
    UNION ALL SELECT 'frequent_visitors', count(*) FROM (${frequent_visitors})
    UNION ALL SELECT 'future_appointments', count(*) FROM (${future_appointments})
    UNION ALL SELECT 'inactive_doctors', count(*) FROM (${inactive_doctors})
    UNION ALL SELECT 'invoice_summary', count(*) FROM (${invoice_summary})
    UNION ALL SELECT 'largest_bills', count(*) FROM (${largest_bills})
    UNION ALL SELECT 'latest_invoice', count(*) FROM (${latest_invoice})
    UNION ALL SELECT 'length_of_stay_by_department', count(*) FROM (${length_of_stay_by_department})
    UNION ALL SELECT 'monthly_encounters', count(*) FROM (${monthly_encounters})
    UNION ALL SELECT 'monthly_revenue', count(*) FROM (${monthly_revenue})
    UNION ALL SELECT 'patient_balances', count(*) FROM (${patient_balances})
    UNION ALL SELECT 'patient_lab_results', count(*) FROM (${patient_lab_results})
    UNION ALL SELECT 'patients_by_age_group', count(*) FROM (${patients_by_age_group})
    UNION ALL SELECT 'readmissions', count(*) FROM (${readmissions})
    UNION ALL SELECT 'results_for_test', count(*) FROM (${results_for_test})
    UNION ALL SELECT 'room_last_discharge', count(*) FROM (${room_last_discharge})
    UNION ALL SELECT 'top_average_invoice', count(*) FROM (${top_average_invoice})
    UNION ALL SELECT 'top_doctors', count(*) FROM (${top_doctors})
    UNION ALL SELECT 'top_medications', count(*) FROM (${top_medications})
    UNION ALL SELECT 'unbilled_patients', count(*) FROM (${unbilled_patients})
) AS stored (report, row_count)

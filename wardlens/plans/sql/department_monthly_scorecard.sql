WITH happening (kind, doctor_id, moment, status, cost) AS (
    SELECT 'visit', doctor_id, appt_datetime, status, NULL FROM appointment
    UNION ALL SELECT 'stay', doctor_id, admit_date, NULL, NULL FROM admission
    UNION ALL SELECT 'drug', doctor_id, start_date, NULL, NULL FROM prescription
    UNION ALL SELECT 'lab', ordered_by, sample_taken, NULL, NULL FROM lab_result
    UNION ALL SELECT 'treatment', doctor_id, performed_on, NULL, unit_cost FROM (${_treatment_owners})
)
SELECT
    dept_id,
    date_trunc('month', moment)::DATE AS month_start,
    count(*) FILTER (kind = 'visit') AS appointments,
    count(*) FILTER (status = 'No-Show') AS no_shows,
    count(*) FILTER (kind = 'stay') AS admissions,
    count(*) FILTER (kind = 'drug') AS prescriptions,
    count(*) FILTER (kind = 'lab') AS lab_orders,
    coalesce(sum(cost), 0)::DECIMAL(22, 2) AS treatment_cost
FROM happening, (${_staff}) AS staff
WHERE happening.doctor_id = staff.doctor_id AND moment IS NOT NULL
GROUP BY ALL

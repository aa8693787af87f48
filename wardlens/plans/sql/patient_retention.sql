WITH visit AS (
    FROM appointment WHERE status = 'Completed' AND patient_id IS NOT NULL AND appt_datetime IS NOT NULL
),
member AS (
    SELECT patient_id, date_trunc('month', min(appt_datetime))::DATE AS cohort_month FROM visit GROUP BY patient_id
),
cohort AS (SELECT cohort_month, count(*) AS members FROM member GROUP BY cohort_month)
SELECT
    cohort_month,
    date_diff('month', cohort_month, appt_datetime::DATE)::INT AS months_later,
    count(DISTINCT patient_id) AS patients,
    count(DISTINCT patient_id) / any_value(members) AS share
FROM visit JOIN member USING (patient_id) JOIN cohort USING (cohort_month)
GROUP BY ALL

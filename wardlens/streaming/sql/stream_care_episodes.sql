WITH visit AS (
    SELECT
        patient_id,
        appt_datetime,
        lag(appt_datetime) OVER (PARTITION BY patient_id ORDER BY appt_datetime) AS previous_visit,
        appt_datetime > previous_visit + INTERVAL 720 HOURS AS opens
    FROM appointment
    WHERE status = 'Completed' AND patient_id IS NOT NULL AND appt_datetime IS NOT NULL
)
SELECT patient_id, min(appt_datetime) AS first_visit, max(appt_datetime) AS last_visit, count(*) AS visits
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY patient_id ORDER BY appt_datetime) AS episode FROM visit)
GROUP BY patient_id, episode

WITH working_day AS (
    SELECT DISTINCT doctor_id, CAST(appt_datetime AS DATE) AS day FROM appointment WHERE appt_datetime IS NOT NULL
)
SELECT
    doctor.doctor_id,
    first_name || ' ' || last_name AS doctor_name,
    earlier.day AS appt_datetime,
    later.day AS next_appt_date,
    (later.day - earlier.day)::INT AS gaps_between
FROM working_day AS earlier
ASOF JOIN working_day AS later ON earlier.doctor_id = later.doctor_id AND earlier.day < later.day
JOIN doctor ON doctor.doctor_id = earlier.doctor_id
WHERE gaps_between >= 8
ORDER BY doctor.doctor_id, earlier.day

SELECT
    doctor.doctor_id,
    first_name || ' ' || last_name AS doctor_name,
    sum(missed)::BIGINT AS no_show,
    count(*) AS total_app,
    avg(missed) AS no_show_rate
FROM doctor, (SELECT *, if(status = 'No-Show', 1, 0) AS missed FROM appointment) AS visit
WHERE visit.doctor_id = doctor.doctor_id AND appt_datetime >= '2024-12-15'
GROUP BY ALL
ORDER BY doctor.doctor_id

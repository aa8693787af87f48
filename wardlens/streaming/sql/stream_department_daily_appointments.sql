SELECT
    dept_id,
    CAST(appt_datetime AS DATE) AS appt_date,
    count(*) AS appointments,
    count(*) FILTER (status = 'Cancelled') AS cancelled,
    count(*) FILTER (status = 'No-Show') AS no_shows
FROM appointment, (${_staff}) AS staff
WHERE appointment.doctor_id = staff.doctor_id AND appt_datetime IS NOT NULL
GROUP BY ALL

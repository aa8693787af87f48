SELECT
    dept_id,
    name,
    count(if(place = 0, 1, NULL)) AS d0,
    count(if(place = 1, 1, NULL)) AS d1,
    count(if(place = 2, 1, NULL)) AS d2,
    count(if(place = 3, 1, NULL)) AS d3,
    count(if(place = 4, 1, NULL)) AS d4,
    count(if(place = 5, 1, NULL)) AS d5,
    count(if(place = 6, 1, NULL)) AS d6,
    count(if(place BETWEEN 0 AND 6, 1, NULL)) AS total_appt
FROM (SELECT doctor_id, CAST(appt_datetime AS DATE) - DATE '2025-06-09' AS place FROM appointment) AS visit,
    (${_staff}) AS staff
WHERE visit.doctor_id = staff.doctor_id
GROUP BY ALL
ORDER BY dept_id

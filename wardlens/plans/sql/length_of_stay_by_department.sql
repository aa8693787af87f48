SELECT
    dept_id,
    name,
    avg(epoch_us(ifnull(discharge_date, TIMESTAMP '2025-06-15')) - epoch_us(admit_date)) / 86400e6 AS avg_stay
FROM admission, (${_staff}) AS staff
WHERE admission.doctor_id = staff.doctor_id
GROUP BY ALL
ORDER BY dept_id

SELECT daily_hour, count(*) AS patient_cnt
FROM appointment, (VALUES ('12AM-6AM', 0, 6), ('7AM-12PM', 7, 12), ('1PM-6PM', 13, 18), ('7PM-12AM', 19, 23))
    AS band (daily_hour, first_hour, last_hour)
WHERE coalesce(hour(appt_datetime), 23) BETWEEN first_hour AND last_hour
GROUP BY ALL
ORDER BY patient_cnt DESC, daily_hour

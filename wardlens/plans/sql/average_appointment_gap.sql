WITH gap AS (
    SELECT doctor_id, day - lag(day) OVER (PARTITION BY doctor_id ORDER BY day) AS days
    FROM (SELECT doctor_id, CAST(appt_datetime AS DATE) AS day FROM appointment WHERE appt_datetime IS NOT NULL)
)
SELECT
    doctor_id,
    first_name || ' ' || last_name AS doctor_name,
    (
        SELECT ((20 * sum(days) + count(days)) // nullif(2 * count(days), 0))::BIGINT * 0.1
        FROM gap
        WHERE doctor_id = doctor.doctor_id
    )::DECIMAL(12, 1) AS avg_gaps_between
FROM doctor
ORDER BY doctor_id

SELECT strftime(moment, '%m-%Y') AS month_year, count(*) AS total_patients
FROM (
    SELECT 'visit' AS kind, appt_datetime AS moment FROM appointment
    UNION ALL
    SELECT 'stay', admit_date FROM admission
)
WHERE moment IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT kind) = 2
ORDER BY month_year

SELECT
    ['0-20 Yr', '20-40 Yr', '40-60 Yr', '61+ Yr'][
        1 + coalesce((age > 20)::INT + (age > 40)::INT + (age > 60)::INT, 3)
    ] AS age_group,
    count(*) AS "count"
FROM (${_patient_ages})
GROUP BY ALL
ORDER BY ALL

-- An episode starts on a day whose eve no order covers.
WITH usable AS (
    FROM prescription WHERE patient_id IS NOT NULL AND med_id IS NOT NULL AND start_date <= end_date
),
opening AS (
    SELECT DISTINCT patient_id, med_id, start_date AS episode_start
    FROM usable
    WHERE NOT EXISTS (
        FROM usable AS other
        WHERE other.patient_id = usable.patient_id
            AND other.med_id = usable.med_id
            AND usable.start_date - 1 BETWEEN other.start_date AND other.end_date
    )
)
SELECT
    usable.patient_id,
    usable.med_id,
    episode_start,
    max(end_date) AS episode_end,
    (max(end_date) - episode_start + 1)::INT AS days_covered,
    count(*) AS prescriptions
FROM usable
ASOF JOIN opening
    ON usable.patient_id = opening.patient_id AND usable.med_id = opening.med_id AND start_date >= episode_start
GROUP BY usable.patient_id, usable.med_id, episode_start

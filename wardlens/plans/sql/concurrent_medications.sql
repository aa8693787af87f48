WITH orders AS (FROM prescription WHERE patient_id IS NOT NULL AND med_id IS NOT NULL AND start_date <= end_date),
-- Between two days on which an order of a patient begins or has ended, their medications stay the same.
spells AS (
    SELECT patient_id, day, lead(day) OVER (PARTITION BY patient_id ORDER BY day) AS next_day
    FROM (SELECT patient_id, start_date AS day FROM orders UNION SELECT patient_id, end_date + 1 FROM orders)
),
taken AS (
    SELECT DISTINCT patient_id, day, next_day, med_id
    FROM spells JOIN orders USING (patient_id)
    WHERE day BETWEEN start_date AND end_date
)
SELECT
    one.med_id,
    other.med_id AS other_med_id,
    count(DISTINCT patient_id) AS patients,
    sum(next_day - day)::BIGINT AS patient_days,
    count(*) FILTER (day <= '2025-06-15' AND next_day > '2025-06-15') AS patients_today
FROM taken AS one JOIN taken AS other USING (patient_id, day, next_day)
WHERE one.med_id < other.med_id
GROUP BY ALL

SELECT
    dept_id,
    date_trunc('month', discharge_date)::DATE AS month_start,
    count(*) AS discharges,
    count(*) FILTER (followed) AS readmitted,
    avg(followed::INT) AS readmission_rate
FROM (
    SELECT *, EXISTS (
        FROM admission AS later
        WHERE later.patient_id = earlier.patient_id
            AND later.admit_date > earlier.admit_date
            AND later.admit_date >= earlier.discharge_date
            AND later.admit_date::DATE - earlier.discharge_date::DATE < 30
    ) AS followed
    FROM admission AS earlier
    WHERE patient_id IS NOT NULL AND admit_date IS NOT NULL AND DATE '2025-06-15' - discharge_date::DATE >= 30
) AS stay, (${_staff}) AS staff
WHERE stay.doctor_id = staff.doctor_id
GROUP BY ALL

WITH workload AS (
    SELECT
        doctor_id,
        concat_ws(' ', first_name, last_name) AS doctor_name,
        dept_id,
        (SELECT count(*) FROM appointment WHERE doctor_id = doctor.doctor_id) AS total_app
    FROM doctor
)
SELECT
    *,
    (
        SELECT 1 + count(*) FROM workload AS busier
        WHERE busier.dept_id IS NOT DISTINCT FROM workload.dept_id AND busier.total_app > workload.total_app
    )::INT AS dc_rank
FROM workload
WHERE total_app > 0

SELECT (
    SELECT coalesce(sum(unit_cost), 0)::DOUBLE FROM treatment WHERE admission_id IN (SELECT admission_id FROM admission)
) / nullif(count(*), 0) AS avg_admission_cost
FROM admission

SELECT *
FROM (${_stay_costs})
ORDER BY total_treatment_cost DESC NULLS FIRST, admission_id
LIMIT 20

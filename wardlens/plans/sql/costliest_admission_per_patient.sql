SELECT DISTINCT ON (patient_id) *
FROM (${_stay_costs})
ORDER BY total_treatment_cost DESC NULLS LAST, admission_id
LIMIT 20

SELECT *, (rank() OVER (ORDER BY cancellation_ratio NULLS LAST, completed_appointments DESC))::INT AS satisfaction_rank
FROM (${doctor_cancellation_ratio})
ORDER BY doctor_id

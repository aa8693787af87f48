SELECT DISTINCT description, count(*) OVER (PARTITION BY description) AS patients
FROM treatment
ORDER BY patients DESC, description NULLS LAST

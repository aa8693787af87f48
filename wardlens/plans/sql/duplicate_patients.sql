SELECT DISTINCT patient_name, dob, count(*) OVER (PARTITION BY patient_name, dob) AS cnt
FROM (SELECT dob, first_name || ' ' || last_name AS patient_name FROM patient)
QUALIFY cnt >= 2
ORDER BY cnt DESC, patient_name NULLS FIRST, dob NULLS FIRST

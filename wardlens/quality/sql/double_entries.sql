SELECT table_name, min(key) AS first_id, max(key) AS last_id, count(*) AS entries
FROM (
    SELECT table_name, key, list(text ORDER BY place) AS content
    FROM (${_stored_values})
    WHERE place > 1 AND table_name NOT IN ('department', 'medication', 'lab_test', 'doctor', 'patient', 'room')
    GROUP BY ALL
)
GROUP BY table_name, content
HAVING entries > 1

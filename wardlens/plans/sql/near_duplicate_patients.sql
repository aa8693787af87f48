-- DuckDB's own edit distance counts bytes, so a slip is spelled out: equal before a position and equal after it.
WITH people AS (
    SELECT
        patient_id,
        dob,
        translate(
            trim(first_name, ' ') || ' ' || trim(last_name, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS name
    FROM patient
)
SELECT a.patient_id, b.patient_id AS other_patient_id, a.dob, (a.name <> b.name)::INT AS distance
FROM people AS a, people AS b
WHERE a.dob = b.dob
    AND a.patient_id < b.patient_id
    AND abs(length(a.name) - length(b.name)) <= 1
    AND list_bool_or([
        left(a.name, kept) = left(b.name, kept)
        AND substring(a.name, kept + 1 + (length(a.name) >= length(b.name))::INT)
            = substring(b.name, kept + 1 + (length(b.name) >= length(a.name))::INT)
        FOR kept IN range(length(a.name) + 1)
    ])

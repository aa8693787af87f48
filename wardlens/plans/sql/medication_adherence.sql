SELECT
    med_id,
    entry_name AS name,
    count(*) AS patients,
    count(*) FILTER (5 * covered >= 4 * days) AS adherent_patients,
    avg(covered / days) AS mean_share_covered
FROM (
    SELECT med_id, sum(days_covered) AS covered, max(episode_end) - min(episode_start) + 1 AS days
    FROM (${medication_episodes})
    SEMI JOIN (
        SELECT patient_id, med_id
        FROM prescription
        WHERE start_date <= end_date
        GROUP BY ALL
        HAVING min(start_date) < max(start_date) OR min(end_date) < max(end_date)
    ) USING (patient_id, med_id)
    GROUP BY patient_id, med_id
), master_list
WHERE kind = 'medication' AND entry_id = med_id
GROUP BY ALL

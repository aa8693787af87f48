SELECT med_id, entry_name AS name, count(*) AS no_of_order
FROM prescription, master_list
WHERE kind = 'medication' AND entry_id = med_id
GROUP BY ALL
ORDER BY count(*) DESC, med_id
LIMIT 25

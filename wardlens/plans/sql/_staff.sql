SELECT doctor_id, entry_id AS dept_id, entry_name AS name
FROM doctor, master_list
WHERE kind = 'department' AND entry_id = doctor.dept_id

-- Every id after the first column points to the table whose key has its name, and ordered_by to doctor.
SELECT child.table_name, child.place, child.column_name, owner.table_name AS parent
FROM (${_declared_columns}) AS child, (${_declared_columns}) AS owner
WHERE child.place > 1 AND owner.place = 1 AND owner.column_name = replace(child.column_name, 'ordered_by', 'doctor_id')

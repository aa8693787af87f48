SELECT * FROM (${all_patient_risk}) WHERE add_cnt > 0

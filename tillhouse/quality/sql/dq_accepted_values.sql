SELECT * FROM $dq_report WHERE test = 'accepted_values'

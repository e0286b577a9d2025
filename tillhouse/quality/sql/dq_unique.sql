SELECT * FROM $dq_report WHERE test = 'unique'

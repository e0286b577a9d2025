SELECT * FROM $dq_report WHERE test = 'not_null'

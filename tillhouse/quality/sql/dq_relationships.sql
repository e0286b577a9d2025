SELECT * FROM $dq_staging_report WHERE test = 'relationships'

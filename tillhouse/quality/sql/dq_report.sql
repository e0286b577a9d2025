SELECT * FROM $dq_staging_report
UNION ALL
SELECT * FROM $dq_model_report

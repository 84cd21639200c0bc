-- with: counted = attendance_ingest, cohort_retention
SELECT * FROM cohort_retention

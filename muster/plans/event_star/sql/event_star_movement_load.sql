WITH moves(movement_type, source_id, employee_id, day, movement_reason,
           from_job, to_job, from_organization, to_organization) AS (
    SELECT 'Hire', transaction_id, employee_id, effective_date, reason_code, NULL, new_job_profile, NULL, new_department
    FROM job_movement_transactions WHERE transaction_type = 'Hire'
    UNION
    SELECT 'Promotion', transaction_id, employee_id, effective_date, 'Promotion',
           prior_job_profile, new_job_profile, new_department, new_department
    FROM job_movement_transactions WHERE transaction_type = 'Promotion'
    UNION
    SELECT 'Transfer', transaction_id, employee_id, effective_date, 'Org Transfer',
           NULL, NULL, prior_department, new_department
    FROM worker_movement_transactions WHERE movement_type IN ('Department Transfer', 'Division Transfer')
)
SELECT movement_type, source_id, employee_id, strftime(day, '%Y%m%d')::INTEGER AS date_key, movement_reason,
       from_job, to_job, from_organization, to_organization,
       employee_id IN (SELECT employee_id FROM core_hr_employees) AS worker_known,
       CASE WHEN day < DATE '2026-01-01' THEN 1 ELSE 2 END AS load_no
FROM moves

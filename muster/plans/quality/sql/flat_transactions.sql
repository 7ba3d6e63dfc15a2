-- What the three flat transaction tables have in common.
SELECT 'job_movement_transactions' AS table_name, transaction_id, employee_id, effective_date
FROM job_movement_transactions
UNION ALL
SELECT 'compensation_change_transactions', transaction_id, employee_id, effective_date
FROM compensation_change_transactions
UNION ALL
SELECT 'worker_movement_transactions', transaction_id, employee_id, effective_date
FROM worker_movement_transactions

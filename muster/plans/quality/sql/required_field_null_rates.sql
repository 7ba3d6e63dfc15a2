WITH filled(table_name, row_count, column_name, filled_count) AS (
    SELECT 'core_hr_employees', count(*),
           unnest(['employee_id', 'worker_id', 'hire_date', 'worker_status', 'business_unit', 'department']),
           unnest([count(employee_id), count(worker_id), count(hire_date), count(worker_status),
                   count(business_unit), count(department)])
    FROM core_hr_employees
    UNION ALL
    SELECT 'job_movement_transactions', count(*),
           unnest(['transaction_id', 'employee_id', 'effective_date', 'transaction_type', 'transaction_status']),
           unnest([count(transaction_id), count(employee_id), count(effective_date), count(transaction_type),
                   count(transaction_status)])
    FROM job_movement_transactions
    UNION ALL
    SELECT 'compensation_change_transactions', count(*),
           unnest(['transaction_id', 'employee_id', 'effective_date', 'transaction_type', 'transaction_status']),
           unnest([count(transaction_id), count(employee_id), count(effective_date), count(transaction_type),
                   count(transaction_status)])
    FROM compensation_change_transactions
    UNION ALL
    SELECT 'worker_movement_transactions', count(*),
           unnest(['transaction_id', 'employee_id', 'effective_date', 'movement_type', 'movement_status']),
           unnest([count(transaction_id), count(employee_id), count(effective_date), count(movement_type),
                   count(movement_status)])
    FROM worker_movement_transactions
)
SELECT table_name, column_name, row_count, row_count - filled_count AS null_count,
       100 * null_count / nullif(row_count, 0) AS null_percent, if(null_percent < 1, 'PASS', 'FAIL') AS status
FROM filled

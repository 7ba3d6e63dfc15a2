WITH keys(table_name, key_value, occurrences, distinct_rows) AS (
    SELECT 'core_hr_employees', employee_id, count(*), count(DISTINCT t) FROM core_hr_employees t GROUP BY 2
    UNION ALL SELECT 'job_movement_transactions', transaction_id, count(*), count(DISTINCT t)
              FROM job_movement_transactions t GROUP BY 2
    UNION ALL SELECT 'compensation_change_transactions', transaction_id, count(*), count(DISTINCT t)
              FROM compensation_change_transactions t GROUP BY 2
    UNION ALL SELECT 'worker_movement_transactions', transaction_id, count(*), count(DISTINCT t)
              FROM worker_movement_transactions t GROUP BY 2
    UNION ALL SELECT 'rescinded_transactions', transaction_wid, count(*), count(DISTINCT t)
              FROM rescinded_transactions t GROUP BY 2
    UNION ALL SELECT 'worker_job', employee_id || '|' || transaction_wid, count(*), count(DISTINCT t)
              FROM worker_job t GROUP BY 2
    UNION ALL SELECT 'worker_compensation', employee_id || '|' || transaction_wid, count(*), count(DISTINCT t)
              FROM worker_compensation t GROUP BY 2
    UNION ALL SELECT 'worker_organization', employee_id || '|' || transaction_wid || '|' || organization_type,
                     count(*), count(DISTINCT t)
              FROM worker_organization t GROUP BY 2
)
SELECT *, distinct_rows > 1 AS conflicting FROM keys WHERE key_value IS NOT NULL AND occurrences > 1

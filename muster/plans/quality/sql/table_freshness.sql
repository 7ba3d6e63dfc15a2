WITH loads(table_name, row_count, last_load) AS (
    SELECT 'core_hr_employees', count(*), max(loaded_at) FROM core_hr_employees
    UNION ALL SELECT 'job_movement_transactions', count(*), max(loaded_at) FROM job_movement_transactions
    UNION ALL SELECT 'compensation_change_transactions', count(*), max(loaded_at) FROM compensation_change_transactions
    UNION ALL SELECT 'worker_movement_transactions', count(*), max(loaded_at) FROM worker_movement_transactions
)
SELECT *, (DATE '2026-02-13' - last_load::DATE)::INTEGER AS days_old, coalesce(days_old <= 0, false) AS is_fresh
FROM loads

-- uses: flat_transactions
WITH records(table_name, disposition, record_year, employee_id) AS (
    SELECT 'core_hr_employees',
           CASE WHEN worker_status = 'Terminated' AND termination_date < DATE '2019-02-13' THEN 'dispose'
                WHEN worker_status = 'Terminated' AND termination_date < DATE '2024-02-13' THEN 'archive'
                ELSE 'keep' END,
           year(termination_date)::INTEGER, employee_id
    FROM core_hr_employees
    UNION ALL
    SELECT table_name, if(effective_date < DATE '2019-02-13', 'archive', 'keep'), year(effective_date)::INTEGER,
        employee_id
    FROM flat_transactions
)
SELECT table_name, disposition, record_year, count(*) AS row_count, count(DISTINCT employee_id) AS employee_count
FROM records GROUP BY ALL

WITH rules AS (
    SELECT employee_id, count(*) AS row_count, NOT regexp_full_match(employee_id, 'EMP[0-9]{6,}') AS bad_id,
           count(*) FILTER (email_work IS NULL OR email_work NOT LIKE '%@%') > 0 AS bad_email,
           count(*) FILTER (worker_status = 'Active' AND coalesce(base_salary, 0) <= 0) > 0 AS bad_salary,
           count(*) FILTER (manager_employee_id NOT IN (SELECT employee_id FROM core_hr_employees)) > 0 AS bad_manager
    FROM core_hr_employees GROUP BY employee_id
)
SELECT employee_id, row_count,
       CASE WHEN row_count > 1 OR bad_id THEN 'reject'
            WHEN bad_email OR bad_salary OR bad_manager THEN 'flag'
            ELSE 'pass' END AS route,
       nullif(concat_ws('|', if(row_count > 1, 'duplicate_id', NULL), if(bad_id, 'id_format', NULL),
                        if(bad_email, 'email', NULL), if(bad_salary, 'salary', NULL),
                        if(bad_manager, 'manager', NULL)), '') AS failed_rules
FROM rules

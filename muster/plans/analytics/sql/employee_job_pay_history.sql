WITH changes AS (
    SELECT DISTINCT 'job' AS history_kind, * FROM job_movement_transactions
    UNION ALL BY NAME
    SELECT DISTINCT 'pay' AS history_kind, * FROM compensation_change_transactions
), names AS (
    SELECT employee_id, min(first_name || ' ' || last_name) AS employee_name FROM core_hr_employees GROUP BY 1
)
SELECT history_kind, transaction_id, employee_id, employee_name,
       (row_number() OVER (PARTITION BY employee_id ORDER BY effective_date, history_kind, transaction_id))::INTEGER
           AS step_no,
       effective_date, transaction_type, prior_job_profile, new_job_profile, prior_base_salary, new_base_salary
FROM changes JOIN names USING (employee_id)

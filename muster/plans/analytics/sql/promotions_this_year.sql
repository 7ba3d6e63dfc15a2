SELECT employee_id, first_name || ' ' || last_name AS employee_name, effective_date,
       prior_job_profile, new_job_profile, prior_job_level, new_job_level
FROM job_movement_transactions JOIN core_hr_employees USING (employee_id)
WHERE transaction_type = 'Promotion' AND effective_date >= DATE '2026-01-01'

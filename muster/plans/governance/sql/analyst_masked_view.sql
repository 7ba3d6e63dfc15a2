SELECT employee_id, worker_id, first_name, last_name, hire_date, worker_status, business_title, business_unit,
       division, department, location, country, 'RESTRICTED' AS base_salary, 'RESTRICTED' AS total_compensation
FROM core_hr_employees

SELECT *, first_name || ' ' || last_name AS employee_name FROM core_hr_employees WHERE worker_status = 'Active'

SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name, e.business_title AS employee_title,
       m.employee_id AS manager_id, m.first_name || ' ' || m.last_name AS manager_name,
       m.business_title AS manager_title, m.department AS manager_department,
       (e.worker_status = 'Active' AND m.worker_status = 'Active') IS TRUE AS both_active
FROM core_hr_employees e LEFT JOIN core_hr_employees m ON m.employee_id = e.manager_employee_id

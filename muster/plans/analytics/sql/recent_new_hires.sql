-- uses: active_employees
SELECT employee_id, employee_name, hire_date, business_title, department, location
FROM active_employees WHERE hire_date >= DATE '2026-01-14'

SELECT partner, employee_id, first_name, last_name, worker_status,
       business_title, business_unit, department, manager_employee_id
FROM core_hr_employees
JOIN (VALUES ('north', 'Retail Services'), ('north', 'Field Network'),
             ('south', 'Field Network'), ('south', 'Asset Care'), ('south', 'Business Lending'),
             ('central', 'Group Functions')) assignments(partner, business_unit) USING (business_unit)

-- uses: active_employees
SELECT (row_number() OVER (ORDER BY count(*) DESC, m.employee_id, m.first_name NULLS LAST, m.last_name NULLS LAST,
                                    m.business_title NULLS LAST, m.department NULLS LAST))::INTEGER AS place,
       m.employee_id AS manager_id, m.employee_name AS manager_name, m.business_title AS manager_title, m.department,
       count(*) AS direct_reports
FROM active_employees m JOIN active_employees r ON r.manager_employee_id = m.employee_id
GROUP BY m.employee_id, m.first_name, m.last_name, m.employee_name, m.business_title, m.department
QUALIFY place <= 25

-- uses: active_employees
SELECT (row_number() OVER (ORDER BY count(*) DESC, business_unit NULLS LAST, department NULLS LAST))::INTEGER AS place,
       business_unit, department, count(*) AS hires_ytd
FROM active_employees WHERE hire_date >= DATE '2026-01-01'
GROUP BY business_unit, department
QUALIFY place <= 20

-- uses: active_employees
SELECT job_level, count(*) AS employee_count,
       (sign(sum(base_salary)) * (((abs(sum(base_salary)) * 100)::HUGEINT + 50 * count(*)) // (100 * count(*))))
           ::DECIMAL(20,0) AS avg_salary,
       round(min(base_salary))::DECIMAL(20,0) AS min_salary, round(max(base_salary))::DECIMAL(20,0) AS max_salary
FROM active_employees WHERE base_salary IS NOT NULL GROUP BY job_level

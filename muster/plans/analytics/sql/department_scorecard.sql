-- uses: active_employees
WITH counted AS (
    SELECT department, count(*) AS headcount, sum(years_of_service) AS years, count(years_of_service) AS with_years,
           max(years_of_service) AS max_tenure,
           (SELECT count(*) FROM core_hr_employees e
            WHERE e.department = a.department AND e.termination_date >= DATE '2025-02-13') AS terminations,
           (SELECT count(*) FROM core_hr_employees e JOIN job_movement_transactions j USING (employee_id)
            WHERE e.department = a.department AND j.transaction_type = 'Promotion'
              AND j.effective_date >= DATE '2026-01-01') AS promotions
    FROM active_employees a GROUP BY department
)
SELECT department, headcount,
       (sign(years) * ((20 * abs(years) + with_years) // (2 * with_years)) * 0.1)::DECIMAL(20,1) AS avg_tenure,
       max_tenure,
       terminations, ((2000 * terminations + headcount) // (2 * headcount) * 0.1)::DECIMAL(20,1) AS turnover_rate,
       promotions, ((2000 * promotions + headcount) // (2 * headcount) * 0.1)::DECIMAL(20,1) AS promotion_rate
FROM counted

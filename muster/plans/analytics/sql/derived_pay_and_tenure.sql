-- uses: active_employees
SELECT employee_id, round(base_salary::DECIMAL(30,2) * bonus_target_percent, 2)::DECIMAL(20,2) AS bonus_target_amount,
       (base_salary + bonus_target_amount + annual_equity_grant)::DECIMAL(20,2) AS total_compensation,
       years_of_service AS stored_years,
       CASE WHEN original_hire_date > DATE '2026-02-13' THEN 0
            ELSE (DATE '2026-02-13' - original_hire_date) // 365 END::INTEGER AS computed_years,
       (2026 - year(original_hire_date))::INTEGER AS calendar_years,
       stored_years <> computed_years AS tenure_differs
FROM active_employees

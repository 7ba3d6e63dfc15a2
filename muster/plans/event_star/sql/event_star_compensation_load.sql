SELECT DISTINCT transaction_id AS source_id, component, employee_id,
       strftime(effective_date, '%Y%m%d')::INTEGER AS date_key,
       CASE WHEN component = 'Allowance' THEN coalesce(allowance_type, component) ELSE component END
           AS compensation_type,
       amount::DECIMAL(18,2) AS amount, currency,
       employee_id IN (SELECT employee_id FROM core_hr_employees) AS worker_known,
       CASE WHEN effective_date < DATE '2026-01-01' THEN 1 ELSE 2 END AS load_no
FROM (
    SELECT *, unnest(['Salary', 'Equity', 'Allowance']) AS component,
           unnest([new_base_salary, new_annual_equity, allowance_amount]) AS amount
    FROM compensation_change_transactions
)
WHERE amount IS NOT NULL

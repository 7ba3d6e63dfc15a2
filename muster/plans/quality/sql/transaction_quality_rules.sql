-- uses: flat_transactions
SELECT table_name, transaction_id, 'id_format' AS rule_name, 'error' AS severity, employee_id
FROM flat_transactions WHERE NOT regexp_full_match(employee_id, 'EMP[0-9]{6,}')
UNION
SELECT table_name, transaction_id, 'future_date', 'error', employee_id
FROM flat_transactions WHERE effective_date > DATE '2026-02-13'
UNION
SELECT table_name, transaction_id, 'orphan', 'error', employee_id
FROM flat_transactions ANTI JOIN core_hr_employees USING (employee_id)
UNION
SELECT 'job_movement_transactions', transaction_id, 'promotion_level', 'warning', employee_id
FROM job_movement_transactions WHERE transaction_type = 'Promotion' AND (new_job_level > prior_job_level) IS NOT TRUE
UNION
SELECT 'compensation_change_transactions', transaction_id, 'change_percent', 'warning', employee_id
FROM (
    SELECT *, (prior_base_salary * 100)::HUGEINT AS old_cents, (new_base_salary * 100)::HUGEINT AS new_cents,
           (base_change_percent * 100)::HUGEINT AS basis_points
    FROM compensation_change_transactions
)
WHERE old_cents <> 0 AND abs(10000 * (new_cents - old_cents) - basis_points * old_cents) > abs(old_cents)

WITH versions AS (
    SELECT * FROM (SELECT DISTINCT * FROM worker_movement_transactions)
    QUALIFY transaction_id = max(transaction_id) OVER (PARTITION BY employee_id, effective_date)
), framed AS (
    SELECT *, (SELECT min(n.effective_date) - 1 FROM versions n
               WHERE n.employee_id = v.employee_id AND n.effective_date > v.effective_date) AS valid_to
    FROM versions v
)
SELECT employee_id, effective_date AS valid_from, valid_to, valid_to IS NULL AS is_current,
       new_department AS organization_name, new_location AS location,
       (SELECT min(email_work) FROM core_hr_employees e WHERE e.employee_id = f.employee_id) AS email,
       (SELECT min(hire_date) FROM core_hr_employees e WHERE e.employee_id = f.employee_id) AS hire_date
FROM framed f

-- uses: job_winners
SELECT employee_id, hire_date AS valid_from, coalesce(termination_date - 1, DATE '9999-12-31') AS valid_to
FROM job_winners WHERE hire_date IS NOT NULL
QUALIFY day = max(day) OVER (PARTITION BY employee_id, hire_date)

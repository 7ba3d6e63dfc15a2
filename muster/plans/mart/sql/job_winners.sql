-- uses: job_rows
SELECT *, transaction_effective_date AS day,
       transaction_effective_date = max(transaction_effective_date) OVER (PARTITION BY employee_id) AS is_latest
FROM job_rows WHERE is_winner

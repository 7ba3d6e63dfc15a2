-- uses: job_winners
SELECT employee_id, day AS effective_date, end_date AS effective_date_to,
       transaction_wid, worker_status, job_profile_id, manager_id
FROM job_winners

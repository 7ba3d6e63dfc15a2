-- The latest pay of the workers whose latest job row is active.
-- uses: job_winners, pay_winners
SELECT p.grade_id, p.base_pay
FROM job_winners j JOIN pay_winners p USING (employee_id)
WHERE j.is_latest AND p.is_latest AND j.active AND p.base_pay IS NOT NULL

-- uses: job_winners, pay_winners
SELECT j.employee_id, greatest(j.day, p.day) AS effective_from, least(j.end_date, p.end_date) AS effective_to,
       j.day AS job_start, p.day AS pay_start, j.job_profile_id, p.grade_id, p.base_pay
FROM job_winners j
LEFT JOIN (
    SELECT *, coalesce(lead(day) OVER (PARTITION BY employee_id ORDER BY day) - 1, DATE '9999-12-31') AS end_date
    FROM pay_winners
) p ON p.employee_id = j.employee_id AND p.day <= j.end_date AND j.day <= p.end_date

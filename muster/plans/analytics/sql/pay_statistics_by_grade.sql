-- uses: current_pay
SELECT grade_id, count(*) AS worker_count, avg(base_pay) AS mean_pay, median(base_pay::DOUBLE) AS median_pay,
       min(base_pay) AS min_pay, max(base_pay) AS max_pay
FROM current_pay GROUP BY grade_id

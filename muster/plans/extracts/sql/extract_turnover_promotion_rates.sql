-- uses: fact_movement_load, dim_worker_job_load, fact_headcount_restatement
WITH staffed AS (
    SELECT snapshot_date, count(*) AS staff FROM fact_headcount_restatement WHERE headcount = 1 GROUP BY 1
), months AS (
    SELECT date_trunc('month', effective_date)::DATE AS month_start, count(DISTINCT employee_id) AS movement_employees,
           sum(grade_increase_count + management_level_increase_count)::BIGINT AS promotions,
           count(*) FILTER (employee_status = 'T') AS terminations
    FROM fact_movement_load JOIN dim_worker_job_load USING (employee_id, effective_date)
    GROUP BY 1 ORDER BY 1 DESC LIMIT 12
), based AS (
    SELECT months.*, coalesce(staff, (SELECT arg_max(staff, snapshot_date) FROM staffed), movement_employees)
        AS headcount
    FROM months LEFT JOIN staffed ON snapshot_date = last_day(month_start)
)
SELECT *, ((20000 * promotions + headcount) // (2 * headcount) * 0.01)::DECIMAL(20,2) AS promotion_rate,
       ((20000 * terminations + headcount) // (2 * headcount) * 0.01)::DECIMAL(20,2) AS turnover_rate
FROM based

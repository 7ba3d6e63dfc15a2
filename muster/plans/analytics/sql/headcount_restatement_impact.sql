-- uses: history_at_new_year, dim_worker_job_load
WITH month_ends AS (
    SELECT last_day(DATE '2024-01-01' + to_months(n::INTEGER)) AS snapshot_date FROM range(24) t(n)
), reported AS (
    SELECT snapshot_date, employee_id, true AS was FROM month_ends JOIN history_at_new_year
        ON snapshot_date BETWEEN effective_date AND effective_date_to AND employee_status = 'A'
), restated AS (
    SELECT snapshot_date, employee_id, true AS still FROM month_ends JOIN dim_worker_job_load
        ON snapshot_date BETWEEN effective_date AND effective_date_to AND employee_status = 'A'
)
SELECT snapshot_date, count(was) AS reported_headcount, count(still) AS restated_headcount,
       count(*) - count(was) AS workers_added, count(*) - count(still) AS workers_removed
FROM reported FULL JOIN restated USING (snapshot_date, employee_id)
GROUP BY snapshot_date

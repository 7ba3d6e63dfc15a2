-- The mean is rounded in whole numbers, since DuckDB divides decimals as doubles.
-- uses: fact_headcount_restatement, dim_worker_job_load, latest_reference, latest_departments
WITH metrics(metric_name, metric_value, unit) AS (
    SELECT 'ActiveHeadcount', count(*), 'Count' FROM fact_headcount_restatement
    WHERE snapshot_date = DATE '2026-01-31' AND headcount = 1
    UNION ALL SELECT 'TotalMovements', count(*), 'Count' FROM dim_worker_job_load
    UNION ALL SELECT 'AvgBasePay', ((sum(base_pay) * 10000)::HUGEINT + 50 * count(*)) // (100 * count(*)) * 0.01, 'None'
              FROM dim_worker_job_load WHERE is_current_job_row AND active AND base_pay > 0
    UNION ALL SELECT 'ActiveCompanies', count(*), 'Count' FROM latest_reference WHERE feed = 'company'
    UNION ALL SELECT 'ActiveDepartments', count(*), 'Count' FROM latest_departments WHERE active
)
SELECT metric_name, coalesce(metric_value, 0)::DECIMAL(20,2) AS metric_value, unit FROM metrics

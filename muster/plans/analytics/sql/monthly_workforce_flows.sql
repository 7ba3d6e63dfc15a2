WITH flows(flow, day, business_unit) AS (
    SELECT 'hire', hire_date, business_unit FROM core_hr_employees
    UNION ALL SELECT 'exit', termination_date, business_unit FROM core_hr_employees
    UNION ALL SELECT 'transfer', effective_date, new_business_unit FROM worker_movement_transactions
              WHERE movement_type IN ('Department Transfer', 'Division Transfer')
)
SELECT date_trunc('month', day)::DATE AS month_start, business_unit, count(*) FILTER (flow = 'hire') AS hires,
       count(*) FILTER (flow = 'exit') AS terminations, count(*) FILTER (flow = 'transfer') AS transfers
FROM flows WHERE day >= DATE '2025-02-13' GROUP BY ALL

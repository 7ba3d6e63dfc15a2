-- uses: worker_job_source_load, worker_org_source_load, worker_comp_source_load
WITH feeds AS (
    SELECT 'job' AS feed, * FROM worker_job_source_load
    UNION ALL BY NAME SELECT 'organization' AS feed, * FROM worker_org_source_load
    UNION ALL BY NAME SELECT 'compensation' AS feed, * FROM worker_comp_source_load
), judged AS (
    SELECT DISTINCT feed, employee_id, transaction_effective_date AS effective_date, transaction_wid, obsolete_at,
           max(transaction_wid) FILTER (is_winner) OVER (PARTITION BY feed, employee_id, effective_date)
               AS standing_wid,
           bool_or(is_winner) OVER (PARTITION BY employee_id, effective_date) AS day_stands
    FROM feeds
    QUALIFY NOT bool_or(is_winner) OVER (PARTITION BY feed, employee_id, effective_date, transaction_wid)
)
SELECT * EXCLUDE (day_stands),
       CASE WHEN obsolete_at IS NOT NULL THEN 'rescinded' WHEN standing_wid IS NOT NULL THEN 'corrected'
            ELSE 'ineligible' END AS reason,
       obsolete_at IS NOT NULL AND NOT day_stands AS soft_deleted
FROM judged

-- What the suite finds in a mart that was loaded correctly: no repeated keys and no broken histories.
-- uses: mart_daily_batch, dim_reference_load, reference_deliveries
WITH keyed(name) AS (
    VALUES ('dim_day_load'), ('dim_reference_load'), ('dim_department_load'), ('dim_worker_job_load'),
           ('dim_worker_status_load'), ('fact_movement_load'), ('fact_headcount_restatement')
), measured(category, test_name, actual) AS (
    SELECT 'ROW_COUNT', table_name, row_count FROM mart_daily_batch
    WHERE table_name IN (FROM keyed) OR (layer = 'staging' AND table_name NOT IN ('worker_profile', 'feed_lines',
        'total'))
    UNION ALL SELECT 'PK_UNIQUENESS', name, 0 FROM keyed
    UNION ALL SELECT 'SCD2_VALIDATION', unnest(['dim_reference_load', 'dim_department_load']), 0
    UNION ALL SELECT 'DATA_QUALITY', 'dim_day_load', 0
    UNION ALL
    SELECT 'DATA_QUALITY', 'dim_reference_load', count(DISTINCT (ref_id, valid_from))
    FROM dim_reference_load JOIN reference_deliveries USING (feed, ref_id)
    WHERE feed = 'grade_profile' AND dt BETWEEN valid_from AND valid_to
      AND (salary_range_minimum > salary_range_midpoint OR salary_range_midpoint > salary_range_maximum)
), judged AS (
    SELECT *, CASE WHEN (actual > 0) = (category = 'ROW_COUNT') THEN 'PASS' ELSE 'FAIL' END AS status FROM measured
)
FROM judged
UNION ALL
SELECT 'SUMMARY', coalesce(category, 'ALL'), count(*) FILTER (status = 'FAIL'), min(status)
FROM judged GROUP BY ROLLUP (category)

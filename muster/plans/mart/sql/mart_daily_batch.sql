-- uses: worker_job_source_load, worker_org_source_load, worker_comp_source_load, dim_reference_load
-- uses: dim_job_profile_load, dim_department_load, dim_position_load, dim_worker_profile_load, dim_worker_job_load
-- uses: dim_worker_status_load, dim_supervisory_org_load, dim_supervisory_org_layers_load, dim_report_to_load
-- uses: dim_report_to_layers_load, fact_movement_load, fact_headcount_restatement
WITH counts(layer, table_name, row_count) AS (
    SELECT 'staging', 'worker_job', count(*) FROM worker_job
    UNION ALL SELECT 'staging', 'worker_organization', count(*) FROM worker_organization
    UNION ALL SELECT 'staging', 'worker_compensation', count(*) FROM worker_compensation
    UNION ALL SELECT 'staging', 'rescinded_transactions', count(*) FROM rescinded_transactions
    UNION ALL SELECT 'staging', 'department_hierarchy', count(*) FROM department_hierarchy
    UNION ALL SELECT 'staging', 'worker_profile', count(*) FROM worker_profile
    UNION ALL SELECT 'staging', 'reference_feeds', count(*) FROM reference_feeds
    UNION ALL SELECT 'staging', 'feed_lines', count(*) FROM feed_lines
    UNION ALL SELECT 'source', 'worker_job_source_load', count(*) FROM worker_job_source_load
    UNION ALL SELECT 'source', 'worker_org_source_load', count(*) FROM worker_org_source_load
    UNION ALL SELECT 'source', 'worker_comp_source_load', count(*) FROM worker_comp_source_load
    UNION ALL SELECT 'dimension', 'dim_day_load', DATE '2031-01-01' - DATE '2015-01-01'
    UNION ALL SELECT 'dimension', 'dim_reference_load', count(*) FROM dim_reference_load
    UNION ALL SELECT 'dimension', 'dim_job_profile_load', count(*) FROM dim_job_profile_load
    UNION ALL SELECT 'dimension', 'dim_department_load', count(*) FROM dim_department_load
    UNION ALL SELECT 'dimension', 'dim_position_load', count(*) FROM dim_position_load
    UNION ALL SELECT 'dimension', 'dim_worker_profile_load', count(*) FROM dim_worker_profile_load
    UNION ALL SELECT 'dimension', 'dim_worker_job_load', count(*) FROM dim_worker_job_load
    UNION ALL SELECT 'dimension', 'dim_worker_status_load', count(*) FROM dim_worker_status_load
    UNION ALL SELECT 'dimension', 'dim_supervisory_org_load', count(*) FROM dim_supervisory_org_load
    UNION ALL SELECT 'dimension', 'dim_supervisory_org_layers_load', count(*) FROM dim_supervisory_org_layers_load
    UNION ALL SELECT 'dimension', 'dim_report_to_load', count(*) FROM dim_report_to_load
    UNION ALL SELECT 'dimension', 'dim_report_to_layers_load', count(*) FROM dim_report_to_layers_load
    UNION ALL SELECT 'fact', 'fact_movement_load', count(*) FROM fact_movement_load
    UNION ALL SELECT 'fact', 'fact_headcount_restatement', count(*) FROM fact_headcount_restatement
)
SELECT coalesce(c.layer, 'all') AS layer, coalesce(c.table_name, 'total') AS table_name,
       sum(row_count)::BIGINT AS row_count
FROM counts c GROUP BY ROLLUP (c.layer, c.table_name)

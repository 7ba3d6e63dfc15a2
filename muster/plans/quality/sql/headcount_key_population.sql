-- uses: fact_headcount_restatement, dim_worker_job_load, dim_reference_load, dim_job_profile_load
-- uses: dim_department_load, dim_position_load
WITH versions(dimension_name, label, valid_from, valid_to) AS (
    SELECT replace(feed, 'grade_profile', 'grade'), ref_id, valid_from, valid_to FROM dim_reference_load
    UNION ALL SELECT feed, ref_name, valid_from, valid_to FROM dim_reference_load
              WHERE feed = 'location' AND trim(ref_name, ' ') <> ''
    UNION ALL SELECT 'job_profile', job_profile_id, valid_from, valid_to FROM dim_job_profile_load
    UNION ALL SELECT 'department', department_id, valid_from, valid_to FROM dim_department_load
    UNION ALL SELECT 'position', position_id, valid_from, valid_to FROM dim_position_load
), wanted AS (
    SELECT snapshot_date,
           unnest(['company', 'cost_center', 'grade', 'job_profile', 'department', 'position', 'location'])
               AS dimension_name,
           unnest([f.company_id, f.cost_center_id, f.grade_id, f.job_profile_id, f.department_id, h.position_id,
                   f.location]) AS label
    FROM fact_headcount_restatement f
    JOIN dim_worker_job_load h
        ON h.employee_id = f.employee_id AND snapshot_date BETWEEN effective_date AND effective_date_to
), found AS (
    SELECT *, EXISTS (FROM versions v WHERE v.dimension_name = w.dimension_name AND v.label = w.label
                                        AND snapshot_date BETWEEN valid_from AND valid_to) AS populated
    FROM wanted w
)
SELECT snapshot_date, dimension_name, count(*) AS fact_rows, count(*) FILTER (populated) AS populated_rows,
       100 * populated_rows / fact_rows AS populated_percent
FROM found GROUP BY snapshot_date, dimension_name

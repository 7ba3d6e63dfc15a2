-- One row per history row and dimension: the id looked up, the version found, and whether the id exists at all.
-- uses: dim_worker_job_load, dim_reference_load, dim_job_profile_load, dim_department_load, dim_position_load
WITH versions AS (
    SELECT replace(feed, 'grade_profile', 'grade') AS dimension_name, ref_id AS label, 1 AS choice, ref_id AS id,
           valid_from, valid_to
    FROM dim_reference_load
    UNION ALL SELECT feed, ref_name, 2, ref_id, valid_from, valid_to FROM dim_reference_load
              WHERE feed = 'location' AND trim(ref_name, ' ') <> ''
    UNION ALL SELECT 'job_profile', job_profile_id, 1, job_profile_id, valid_from, valid_to FROM dim_job_profile_load
    UNION ALL SELECT 'department', department_id, 1, department_id, valid_from, valid_to FROM dim_department_load
    UNION ALL SELECT 'position', position_id, 1, position_id, valid_from, valid_to FROM dim_position_load
), wanted AS (
    SELECT employee_id, effective_date,
           unnest(['company', 'cost_center', 'grade', 'job_profile', 'department', 'position', 'location'])
               AS dimension_name,
           unnest([company_id, cost_center_id, grade_id, job_profile_id, sup_org_id, position_id, location])
               AS business_key
    FROM dim_worker_job_load
)
SELECT w.*, v.id, v.valid_from AS version, coalesce(trim(business_key, ' '), '') = '' AS is_blank,
       EXISTS (FROM versions k WHERE k.dimension_name = w.dimension_name AND k.label = w.business_key) AS is_known
FROM wanted w
LEFT JOIN versions v ON v.dimension_name = w.dimension_name AND v.label = w.business_key
                    AND w.effective_date BETWEEN v.valid_from AND v.valid_to
QUALIFY row_number() OVER (PARTITION BY employee_id, effective_date, w.dimension_name ORDER BY choice, id) = 1

-- uses: movement_links
SELECT employee_id, effective_date, dimension_name, business_key,
       CASE WHEN is_blank THEN 'missing_key' WHEN is_known THEN 'not_valid_on_date' ELSE 'unknown_key' END AS reason
FROM movement_links
WHERE version IS NULL AND dimension_name IN ('company', 'cost_center', 'job_profile', 'department')

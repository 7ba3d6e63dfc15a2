-- uses: movement_links
SELECT dimension_name, count(employee_id) AS fact_rows, count(version) AS resolved_rows,
       count(*) FILTER (is_blank) AS missing_key_rows,
       count(*) FILTER (NOT is_blank AND version IS NULL) AS orphan_rows,
       count(DISTINCT business_key) FILTER (NOT is_blank AND version IS NULL) AS orphan_keys,
       100 * resolved_rows / nullif(fact_rows, 0) AS resolution_percent,
       if(resolution_percent >= 99.9, 'PASS', 'FAIL') AS status
FROM unnest(['company', 'cost_center', 'grade', 'job_profile', 'department', 'position', 'location']) t(dimension_name)
LEFT JOIN movement_links USING (dimension_name)
GROUP BY dimension_name

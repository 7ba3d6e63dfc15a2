-- uses: fact_headcount_restatement, latest_reference, latest_departments
WITH staff AS (
    FROM fact_headcount_restatement WHERE headcount = 1 AND snapshot_date = DATE '2026-01-31'
), counts(section, item_id, headcount) AS (
    SELECT 'trend', snapshot_date::VARCHAR, count(*) FROM fact_headcount_restatement WHERE headcount = 1 GROUP BY 2
    UNION ALL
    SELECT 'company', CASE WHEN trim(company_id, ' ') <> '' THEN company_id ELSE 'Unknown' END, count(*)
    FROM staff GROUP BY 2
    UNION ALL
    (SELECT 'department', sup_org_id, count(*) FROM staff WHERE trim(sup_org_id, ' ') <> ''
     GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 20)
    UNION ALL
    SELECT 'location', location, count(*) FROM staff WHERE trim(location, ' ') <> '' GROUP BY 2
)
SELECT section, item_id, coalesce(r.ref_name, d.department_name) AS item_name, headcount
FROM counts
LEFT JOIN latest_reference r ON section IN ('company', 'location') AND r.feed = section AND r.ref_id = item_id
LEFT JOIN latest_departments d ON section = 'department' AND d.department_id = item_id

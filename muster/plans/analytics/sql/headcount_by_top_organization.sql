-- uses: fact_headcount_restatement, dim_supervisory_org_load
SELECT coalesce(level_1_id, 'Unknown') AS top_id, coalesce(level_1_name, 'Unknown') AS top_name,
       count(*) FILTER (employee_status = 'A') AS headcount, count(*) FILTER (employee_status = 'L') AS on_leave
FROM fact_headcount_restatement h LEFT JOIN dim_supervisory_org_load o ON o.department_id = h.sup_org_id
WHERE snapshot_date = DATE '2026-01-31'
GROUP BY 1, 2

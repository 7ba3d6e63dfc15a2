-- uses: department_walks, fact_headcount_restatement
SELECT above AS department_id, count(DISTINCT member) AS subtree_departments,
       count(*) FILTER (headcount = 1 AND member = above) AS direct_headcount,
       count(*) FILTER (headcount = 1) AS total_headcount,
       count(*) FILTER (employee_status = 'L') AS total_on_leave
FROM (SELECT department_id AS member, unnest(way[1:16]) AS above FROM department_walks)
LEFT JOIN fact_headcount_restatement ON sup_org_id = member AND snapshot_date = DATE '2026-01-31'
GROUP BY above

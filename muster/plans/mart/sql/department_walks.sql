-- Each department's whole way up through listed departments, starting with itself and never repeating one.
-- uses: latest_departments
WITH RECURSIVE walk AS (
    SELECT department_id, [department_id] AS way, parent_dept_id AS next_id FROM latest_departments
    UNION ALL
    SELECT w.department_id, list_append(way, p.department_id), p.parent_dept_id
    FROM walk w JOIN latest_departments p ON p.department_id = w.next_id
    WHERE NOT list_contains(way, p.department_id)
)
SELECT *, coalesce(list_contains(way, next_id), false) AS loops
FROM walk QUALIFY len(way) = max(len(way)) OVER (PARTITION BY department_id)

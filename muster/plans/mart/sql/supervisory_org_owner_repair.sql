-- uses: department_walks, department_owner_backfill, latest_profiles
WITH levels AS (
    SELECT department_id, generate_subscripts(way, 1)::INTEGER AS level_no, unnest(list_reverse(way)) AS level_id
    FROM department_walks WHERE NOT loops AND len(way) <= 15
    UNION ALL
    SELECT department_id, 0, department_id FROM department_walks WHERE loops OR len(way) > 15
)
SELECT l.*, o.owner_ein AS manager_id, p.preferred_full_name AS manager_name
FROM levels l
JOIN department_owner_backfill o ON o.department_id = l.level_id
LEFT JOIN latest_profiles p ON p.worker_id = o.owner_ein

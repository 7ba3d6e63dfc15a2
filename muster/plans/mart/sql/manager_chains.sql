-- uses: job_winners
WITH RECURSIVE managed AS (
    SELECT employee_id, CASE WHEN trim(manager_id, ' ') <> '' THEN manager_id END AS manager_id
    FROM job_winners WHERE is_latest
), walk AS (
    SELECT employee_id, []::VARCHAR[] AS chain, employee_id AS last_id FROM managed
    UNION ALL
    SELECT w.employee_id, list_append(chain, m.manager_id), m.manager_id
    FROM walk w JOIN managed m ON m.employee_id = w.last_id
    WHERE len(chain) < 15 AND m.manager_id <> w.employee_id AND NOT list_contains(chain, m.manager_id)
)
SELECT employee_id, chain FROM walk QUALIFY len(chain) = max(len(chain)) OVER (PARTITION BY employee_id)

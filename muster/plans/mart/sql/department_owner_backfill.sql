-- uses: latest_departments, latest_profiles
WITH owned AS (
    SELECT department_id, department_name, dept_name_with_manager_name, trim(owner_ein, ' ') <> '' AS delivered,
           CASE WHEN delivered THEN owner_ein ELSE (
               SELECT manager_id FROM worker_job j
               WHERE j.supervisory_organization = d.department_id AND worker_status = 'Active'
                 AND trim(manager_id, ' ') <> ''
               ORDER BY transaction_effective_date DESC, transaction_entry_date DESC, manager_id DESC LIMIT 1
           ) END AS owner_id
    FROM latest_departments d
)
SELECT department_id, owner_id AS owner_ein,
       CASE WHEN delivered THEN 'feed' WHEN owner_id IS NULL THEN 'none' ELSE 'backfill' END AS owner_source,
       coalesce(department_name || ' (' || preferred_full_name || ')', dept_name_with_manager_name)
           AS dept_name_with_manager_name
FROM owned LEFT JOIN latest_profiles ON worker_id = owner_id

SELECT * FROM department_hierarchy WHERE trim(department_id, ' ') <> ''
QUALIFY load_seq = max(load_seq) OVER (PARTITION BY dt, department_id)

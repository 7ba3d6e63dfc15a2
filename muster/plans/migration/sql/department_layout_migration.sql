SELECT load_seq, dt, department_id, parent_dept_id, owner_ein,
       (SELECT worker_wid FROM worker_profile p WHERE p.worker_id = d.owner_ein AND trim(p.worker_id, ' ') <> ''
        ORDER BY p.dt DESC, p.load_seq DESC LIMIT 1) AS owner_ein_wid
FROM department_hierarchy d

SELECT * FROM worker_profile WHERE trim(worker_id, ' ') <> ''
QUALIFY load_seq = max(load_seq) OVER (PARTITION BY dt, worker_id)

-- uses: dim_worker_job_load, job_winners, latest_reference
WITH workers AS (
    SELECT h.*, j.worker_type, j.worker_sub_type, j.worker_status
    FROM dim_worker_job_load h LEFT JOIN job_winners j ON j.employee_id = h.employee_id AND j.is_latest
    WHERE is_current_job_row
), sites AS (
    FROM latest_reference WHERE feed = 'location'
), placed AS (
    SELECT coalesce((SELECT ref_id FROM sites WHERE ref_id = w.location),
                    (SELECT min(ref_id) FROM sites WHERE ref_name = w.location)) AS site_id
    FROM workers w WHERE active AND trim(location, ' ') <> ''
)
SELECT 'department' AS section, supervisory_organization AS item, NULL::VARCHAR AS sub_item,
       count(*) AS worker_count, count(DISTINCT manager_id) AS manager_count
FROM workers WHERE active AND supervisory_organization IS NOT NULL GROUP BY 2
UNION ALL SELECT 'worker_type', worker_type, worker_sub_type, count(*), NULL FROM workers WHERE active GROUP BY 2, 3
UNION ALL SELECT 'worker_status', worker_status, NULL, count(*), NULL FROM workers GROUP BY 2
UNION ALL SELECT 'location', ref_id, ref_name, count(site_id), NULL
          FROM sites LEFT JOIN placed ON site_id = ref_id GROUP BY 2, 3

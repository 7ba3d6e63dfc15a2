-- uses: dim_worker_job_load, latest_reference
WITH paid AS (
    FROM dim_worker_job_load WHERE is_current_job_row AND active AND base_pay > 0
), members(section, item_id, item_name, base_pay, range_minimum, range_midpoint, range_maximum) AS (
    SELECT 'grade', ref_id, ref_name, base_pay, salary_range_minimum, salary_range_midpoint, salary_range_maximum
    FROM paid JOIN latest_reference ON feed = 'grade_profile' AND ref_id = grade_id
    UNION ALL
    SELECT 'job_family', job_family, job_family_name, base_pay, NULL, NULL, NULL
    FROM paid JOIN latest_reference ON feed = 'job_profile' AND ref_id = job_profile_id WHERE job_family IS NOT NULL
    UNION ALL
    SELECT 'job_profile', ref_id, ref_name, base_pay, NULL, NULL, NULL
    FROM paid JOIN latest_reference ON feed = 'job_profile' AND ref_id = job_profile_id
), items AS (
    SELECT section, item_id, min(item_name) AS item_name, count(*) AS item_count,
           (((sum(base_pay) * 10000)::HUGEINT + 50 * count(*)) // (100 * count(*)) * 0.01)::DECIMAL(20,2) AS avg_pay,
           min(base_pay) AS min_pay, max(base_pay) AS max_pay, range_minimum, range_midpoint, range_maximum
    FROM members GROUP BY ALL
)
SELECT * FROM items
QUALIFY section <> 'job_profile' OR row_number() OVER (PARTITION BY section ORDER BY avg_pay DESC, item_id) <= 20
UNION ALL BY NAME
SELECT 'summary' AS section, unnest(['mean', 'median']) AS item_id, count(*) AS item_count,
       unnest([((sum(avg_pay) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01,
               list(avg_pay ORDER BY avg_pay)[count(*) // 2 + 1]])::DECIMAL(20,2) AS avg_pay
FROM items WHERE section = 'grade' HAVING count(*) > 0

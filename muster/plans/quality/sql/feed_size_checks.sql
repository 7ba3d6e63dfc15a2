-- uses: latest_profiles, job_winners, landed_lines
WITH sizes AS (
    SELECT (SELECT count(*) FROM worker_job) AS job_rows, (SELECT count(*) FROM worker_compensation) AS pay_rows,
           (SELECT count(*) FROM worker_organization) AS organization_rows,
           (SELECT count(*) FROM latest_profiles) AS profiles,
           (SELECT count(DISTINCT worker_id) FROM worker_profile WHERE trim(worker_id, ' ') <> '' AND dt = (
                SELECT DISTINCT dt FROM worker_profile ORDER BY dt DESC LIMIT 1 OFFSET 1)) AS earlier_profiles,
           (SELECT count(DISTINCT nullif(left(trim(fields[list_position(names, 'position_id')], ' '), 30), ''))
            FROM landed_lines WHERE feed = 'positions' AND outcome = 'loaded'
             AND dt = (SELECT max(dt) FROM feed_lines WHERE feed = 'positions')) AS positions,
           (SELECT count(*) FROM job_winners WHERE active AND DATE '2025-12-31' BETWEEN day AND end_date) AS headcount,
           (SELECT count(*) FROM job_winners WHERE active AND DATE '2024-12-31' BETWEEN day AND end_date) AS earlier
), bounds(check_name, actual, expected, is_minimum) AS (
    SELECT 'enough_job_rows', job_rows, greatest(pay_rows * 85 // 100, 1), true FROM sizes
    UNION ALL SELECT 'enough_pay_rows', pay_rows, job_rows * 85 // 100, true FROM sizes
    UNION ALL SELECT 'enough_organization_rows', organization_rows, job_rows * 255 // 100, true FROM sizes
    UNION ALL SELECT 'enough_profiles', profiles, greatest(earlier_profiles * 85 // 100, 1), true FROM sizes
    UNION ALL SELECT 'enough_positions', positions, profiles * 85 // 100, true FROM sizes
    UNION ALL SELECT 'not_too_many_positions', positions, profiles * 115 // 100, false FROM sizes
    UNION ALL SELECT 'headcount_not_too_low', headcount, earlier * 65 // 100, true FROM sizes
    UNION ALL SELECT 'headcount_not_too_high', headcount, if(earlier = 0, profiles, earlier * 135 // 100), false
              FROM sizes
)
SELECT check_name, actual, expected,
       if(if(is_minimum, actual >= expected, actual <= expected), 'PASS', 'FAIL') AS status
FROM bounds

-- The cleaned lines of all position files that don't fail.
-- uses: landed_lines, landed_files
SELECT dt, file_name, line_no,
       left(v[list_position(names, 'position_id')], 30) AS position_id,
       left(v[list_position(names, 'supervisory_organization')], 100) AS supervisory_organization,
       CASE WHEN contains(day, '0000') THEN NULL
            WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_strptime(day, '%Y-%m-%d')
            WHEN regexp_full_match(day, '\d\d/\d\d/\d{4}') THEN try_strptime(day, '%m/%d/%Y')
       END::DATE AS effective_date,
       left(v[list_position(names, 'reason')], 256) AS reason,
       left(v[list_position(names, 'worker_type')], 30) AS worker_type,
       left(v[list_position(names, 'worker_sub_type')], 30) AS worker_sub_type,
       left(v[list_position(names, 'job_profile')], 30) AS job_profile,
       left(v[list_position(names, 'job_title')], 200) AS job_title,
       left(v[list_position(names, 'business_title')], 200) AS business_title,
       left(v[list_position(names, 'time_type')], 256) AS time_type,
       left(v[list_position(names, 'location')], 100) AS location
FROM (
    SELECT dt, file_name, line_no, names, list_transform(fields, lambda f: nullif(trim(f, ' '), '')) AS v,
           v[list_position(names, 'effective_date')] AS day
    FROM landed_lines JOIN landed_files USING (feed, dt, file_name)
    WHERE feed = 'positions' AND outcome = 'loaded' AND malformed_lines <= 100
)

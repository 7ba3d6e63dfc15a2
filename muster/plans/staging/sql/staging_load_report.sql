-- uses: landed_files
WITH per_feed AS (
    SELECT dt, feed, count(file_name) AS file_count, count(*) FILTER (f.malformed_lines > 100) AS failed_files,
           coalesce(sum(f.malformed_lines), 0)::BIGINT AS malformed_lines,
           coalesce(sum(f.rows_loaded) FILTER (f.malformed_lines <= 100), 0)::BIGINT AS rows_loaded
    FROM (SELECT DISTINCT dt, unnest(['worker_profile', 'positions']) AS feed FROM feed_lines)
    LEFT JOIN landed_files f USING (dt, feed)
    GROUP BY dt, feed
)
SELECT *, CASE WHEN file_count = 0 THEN 'MISSING' WHEN failed_files > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       (sum(rows_loaded) OVER (PARTITION BY dt))::BIGINT AS day_rows,
       CASE WHEN max(failed_files) OVER (PARTITION BY dt) > 0 THEN 'PARTIAL_FAILURE' ELSE 'SUCCESS' END AS day_status
FROM per_feed

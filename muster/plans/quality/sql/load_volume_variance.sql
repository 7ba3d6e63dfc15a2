WITH volumes(table_name, feed, dt, row_count) AS (
    SELECT 'feed_lines', feed, dt, count(*) FILTER (line_text <> '' AND line_no > header)
    FROM (SELECT *, min(line_no) OVER (PARTITION BY feed, dt, file_name) AS header FROM feed_lines) GROUP BY 2, 3
    UNION ALL SELECT 'reference_feeds', feed, dt, count(*) FROM reference_feeds GROUP BY 2, 3
    UNION ALL SELECT 'department_hierarchy', 'department_hierarchy', dt, count(*) FROM department_hierarchy GROUP BY 3
    UNION ALL SELECT 'worker_profile', 'worker_profile', dt, count(*) FROM worker_profile GROUP BY 3
)
SELECT *, lag(row_count) OVER (PARTITION BY table_name, feed ORDER BY dt) AS previous_count,
       row_count - previous_count AS difference, 100 * difference / nullif(previous_count, 0) AS variance_percent,
       CASE WHEN previous_count IS NULL THEN 'FIRST'
            WHEN difference = 0 OR abs(variance_percent) < 5 THEN 'OK'
            ELSE 'ALERT' END AS status
FROM volumes

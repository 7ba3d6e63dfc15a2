-- uses: landed_lines
SELECT feed, dt, file_name, max(len(names))::INTEGER AS column_count,
       count(*) FILTER (outcome = 'loaded') AS rows_loaded,
       count(*) FILTER (outcome = 'malformed') AS malformed_lines,
       count(*) FILTER (outcome = 'empty') AS empty_lines
FROM landed_lines GROUP BY ALL

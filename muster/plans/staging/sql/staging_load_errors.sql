-- uses: landed_lines
SELECT feed, dt, file_name, line_no, line_text, reason,
       count(*) OVER (PARTITION BY feed, dt, file_name) AS file_errors, file_errors > 100 AS file_failed
FROM landed_lines WHERE outcome = 'malformed'

-- uses: job_winners
WITH kept AS (
    FROM job_winners WHERE is_latest AND active
), spans AS (
    SELECT m.employee_id, m.business_title, count(*) AS span
    FROM kept m JOIN kept r ON r.manager_id = m.employee_id GROUP BY ALL
)
(SELECT 'manager' AS section, employee_id AS item, business_title AS manager_title, span AS total
 FROM spans ORDER BY span DESC, employee_id LIMIT 100)
UNION ALL
SELECT 'band', CASE WHEN span <= 3 THEN '1-3' WHEN span <= 6 THEN '4-6' WHEN span <= 10 THEN '7-10'
                    WHEN span <= 15 THEN '11-15' ELSE '16+' END, NULL, count(*)
FROM spans GROUP BY 2

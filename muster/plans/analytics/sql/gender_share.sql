-- uses: active_employees
WITH counts(breakdown, group_name, gender, headcount) AS (
    SELECT 'department', department, gender, count(*) FROM active_employees GROUP BY 2, 3
    UNION ALL SELECT 'business_unit', business_unit, gender, count(*) FROM active_employees GROUP BY 2, 3
)
SELECT * EXCLUDE (everyone), ((2000 * headcount + everyone) // (2 * everyone) * 0.1)::DECIMAL(20,1) AS percentage
FROM (SELECT *, sum(headcount) OVER (PARTITION BY breakdown, group_name) AS everyone FROM counts)

-- Means are rounded in whole numbers, since DuckDB divides decimals as doubles.
-- uses: active_employees
WITH members(breakdown, group_1, group_2, is_manager, years) AS (
    SELECT 'business_unit', business_unit, NULL, is_manager, years_of_service FROM active_employees
    UNION ALL SELECT 'location', country, location, is_manager, years_of_service FROM active_employees
    UNION ALL SELECT 'job_level', job_level::VARCHAR, management_level, is_manager,
        years_of_service FROM active_employees
)
SELECT breakdown, group_1, group_2, count(*) AS headcount, count(*) FILTER (is_manager) AS managers,
       (sign(sum(years)) * ((20 * abs(sum(years)) + count(years)) // (2 * count(years))) * 0.1)::DECIMAL(20,1)
           AS avg_tenure
FROM members GROUP BY ALL

WITH bands(population, tenure_band, low, high) AS (
    VALUES ('active', '< 1 year', NULL, 1), ('active', '1-3 years', 1, 3), ('active', '3-5 years', 3, 5),
           ('active', '5-10 years', 5, 10), ('active', '10-15 years', 10, 15), ('active', '15+ years', 15, NULL),
           ('leavers', '< 1 year', NULL, 1), ('leavers', '1-2 years', 1, 2), ('leavers', '2-5 years', 2, 5),
           ('leavers', '5+ years', 5, NULL)
), counts AS (
    SELECT population, tenure_band, count(*) AS employee_count, sum(count(*)) OVER (PARTITION BY population) AS everyone
    FROM core_hr_employees
    JOIN bands ON (years_of_service >= low) IS NOT FALSE AND (high IS NULL OR years_of_service < high)
    WHERE if(population = 'active', worker_status = 'Active', termination_date >= DATE '2025-02-13')
    GROUP BY population, tenure_band
)
SELECT * EXCLUDE (everyone), ((2000 * employee_count + everyone) // (2 * everyone) * 0.1)::DECIMAL(20,1) AS percentage
FROM counts

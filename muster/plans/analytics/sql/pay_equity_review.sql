-- uses: active_employees
SELECT business_unit, job_level, currency,
       count(*) FILTER (gender = 'F') AS female_count, count(*) FILTER (gender = 'M') AS male_count,
       avg(base_salary) FILTER (gender = 'F') AS female_mean, avg(base_salary) FILTER (gender = 'M') AS male_mean,
       median(base_salary::DOUBLE) FILTER (gender = 'F') AS female_median,
       median(base_salary::DOUBLE) FILTER (gender = 'M') AS male_median,
       100 * (male_mean - female_mean) / male_mean AS mean_gap_percent,
       100 * (male_median - female_median) / male_median AS median_gap_percent
FROM active_employees WHERE gender IN ('F', 'M') AND base_salary > 0
GROUP BY business_unit, job_level, currency

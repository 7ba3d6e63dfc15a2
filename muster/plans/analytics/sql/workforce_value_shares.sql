-- uses: latest_profiles
WITH observed(attribute, attribute_value) AS (
    SELECT 'gender', gender FROM latest_profiles
    UNION ALL SELECT 'generation', generation FROM latest_profiles
    UNION ALL SELECT 'race_ethnicity', race_ethnicity FROM latest_profiles
    UNION ALL SELECT 'action', action FROM worker_job
    UNION ALL SELECT 'primary_termination_category', primary_termination_category FROM worker_job
              WHERE action = 'Termination'
), shares AS (
    SELECT *, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share_percent
    FROM observed GROUP BY attribute, attribute_value
)
FROM shares WHERE attribute_value <> ''
QUALIFY attribute <> 'race_ethnicity'
     OR row_number() OVER (PARTITION BY attribute ORDER BY row_count DESC, attribute_value) <= 8

-- Each value is wrapped with its type, which also keeps UNPIVOT from dropping the nulls.
WITH wrapped AS (
    SELECT 'core_hr_employees' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM core_hr_employees) ON COLUMNS(*))
    UNION ALL
    SELECT 'job_movement_transactions' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM job_movement_transactions) ON COLUMNS(*))
    UNION ALL
    SELECT 'compensation_change_transactions' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM compensation_change_transactions) ON COLUMNS(*))
    UNION ALL
    SELECT 'worker_movement_transactions' AS table_name, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM worker_movement_transactions) ON COLUMNS(*))
), counted AS (
    SELECT table_name, name AS column_name, count(*) AS n,
           if(value[1] = 'TIMESTAMP', strftime(try_cast(value[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), value[2])
               AS text,
           if(value[1] SIMILAR TO 'INTEGER|DECIMAL.*', try_cast(value[2] AS DECIMAL(28, 6)), 0) AS number
    FROM wrapped GROUP BY table_name, name, value
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (trim(text, ' ') = ''), 0)::BIGINT AS blank_count, count(text) AS distinct_count,
       any_value(text ORDER BY number, text) AS min_value, any_value(text ORDER BY number DESC, text DESC) AS max_value,
       any_value(text ORDER BY n DESC, number, text) AS top_value,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
FROM information_schema.columns LEFT JOIN counted USING (table_name, column_name)
WHERE table_name = 'core_hr_employees' OR table_name SIMILAR TO '.*_(movement|change)_transactions'
GROUP BY ALL

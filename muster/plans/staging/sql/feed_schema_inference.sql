-- uses: landed_values
SELECT feed, column_name,
       CASE count(v)
            WHEN 0 THEN 'string'
            WHEN count(*) FILTER (regexp_full_match(v, '-?[0-9]{1,18}')) THEN 'integer'
            WHEN count(*) FILTER (regexp_full_match(v, '-?[0-9]{1,18}(\.[0-9]+)?')) THEN 'decimal'
            WHEN count(try_strptime(v, '%Y-%m-%d')) FILTER (regexp_full_match(v, '\d{4}-\d\d-\d\d') AND v > '0001')
                THEN 'date'
            WHEN count(*) FILTER (lower(v) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(v) AS value_count, coalesce(max(length(v)), 0)::INTEGER AS max_length
FROM (SELECT feed, column_name, nullif(trim(value, ' '), '') AS v FROM landed_values)
GROUP BY feed, column_name

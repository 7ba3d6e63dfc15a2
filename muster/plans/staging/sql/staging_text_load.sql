-- uses: landed_values
SELECT feed, dt, column_name, count(*) FILTER (loaded) AS row_count, count(value) AS filled_count,
       count(DISTINCT value) AS distinct_count, coalesce(sum(length(value)), 0)::BIGINT AS char_count
FROM landed_values GROUP BY ALL

-- uses: department_walks
SELECT department_id,
       CASE WHEN next_id = department_id THEN 'in_cycle'
            WHEN loops THEN 'below_cycle'
            WHEN trim(next_id, ' ') <> '' THEN 'orphaned'
            ELSE 'rooted' END AS finding,
       CASE WHEN NOT loops THEN way[-1] END AS top_id,
       CASE WHEN NOT loops THEN len(way) - 1 END::INTEGER AS levels_from_top,
       coalesce(levels_from_top > 14, false) AS too_deep
FROM department_walks

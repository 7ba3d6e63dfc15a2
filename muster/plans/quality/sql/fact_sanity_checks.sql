-- uses: movement_counts, fact_headcount_restatement
WITH totals AS (
    SELECT coalesce(sum(COLUMNS('(.*)_count$')), 0)::BIGINT AS "\1" FROM movement_counts
), measured(check_name, actual, expected) AS (
    SELECT 'hires_present', hire, 0 FROM totals
    UNION ALL SELECT 'terminations_present', termination, 0 FROM totals
    UNION ALL SELECT 'termination_split', voluntary_termination + involuntary_termination, termination FROM totals
    UNION ALL SELECT 'job_change_split', promotion + demotion + lateral_move, job_change FROM totals
    UNION ALL SELECT 'involuntary_split', structured_termination + unstructured_termination, involuntary_termination
              FROM totals
    UNION ALL SELECT 'snapshot_count', count(DISTINCT snapshot_date), 24 FROM fact_headcount_restatement
    UNION ALL SELECT 'snapshot_duplicates', count(*), 0
              FROM (SELECT 1 FROM fact_headcount_restatement GROUP BY snapshot_date, employee_id HAVING count(*) > 1)
)
SELECT *, if(CASE WHEN check_name LIKE '%_present' THEN actual > expected
                  WHEN check_name = 'termination_split' THEN actual <= expected
                  ELSE actual = expected END, 'PASS', 'FAIL') AS status
FROM measured

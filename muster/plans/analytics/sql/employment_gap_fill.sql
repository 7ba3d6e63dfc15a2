-- uses: employment_spells
WITH spells AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from) AS next_start
    FROM employment_spells WHERE valid_from <= valid_to
)
SELECT employee_id, valid_from, if(s.valid_to >= next_start, next_start - 1, s.valid_to) AS valid_to,
       'employed' AS period_type, (s.valid_to >= next_start) IS TRUE AS was_cut
FROM spells s
UNION ALL
SELECT employee_id, valid_to + 1, next_start - 1, 'no_job', false FROM spells WHERE next_start - valid_to > 1

-- uses: employment_spells
SELECT s.*, p.valid_to AS previous_valid_to,
       CASE WHEN s.valid_to < s.valid_from THEN 'REVERSED'
            WHEN p.valid_to IS NULL THEN 'FIRST'
            WHEN p.valid_to >= s.valid_from THEN 'OVERLAPPING'
            WHEN p.valid_to < s.valid_from - 1 THEN 'GAP'
            ELSE 'CONTINUOUS' END AS finding,
       CASE WHEN finding = 'GAP' THEN s.valid_from - p.valid_to - 1 END::INTEGER AS gap_days
FROM employment_spells s
ASOF LEFT JOIN employment_spells p ON p.employee_id = s.employee_id AND p.valid_from < s.valid_from

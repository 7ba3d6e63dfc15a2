-- uses: active_employees
WITH spans AS (
    SELECT count(r.employee_id) AS span
    FROM active_employees m LEFT JOIN active_employees r ON r.manager_employee_id = m.employee_id
    WHERE m.is_manager GROUP BY m.employee_id
)
SELECT span_category, count(*) AS manager_count
FROM spans
ASOF JOIN (VALUES (0, 'Individual Contributor'), (1, '1-3 reports'), (4, '4-7 reports'), (8, '8-12 reports'),
                  (13, '13+ reports')) bands(low, span_category) ON span >= low
GROUP BY span_category

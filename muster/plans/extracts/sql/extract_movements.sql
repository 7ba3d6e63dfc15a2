-- uses: movement_counts, job_winners
SELECT 'by_type' AS section, item, total
FROM (SELECT coalesce(sum(COLUMNS('(.*)_count$')), 0)::BIGINT AS "\1" FROM movement_counts)
UNPIVOT (total FOR item IN (
    external_hire, termination, promotion_process, demotion, lateral_move, job_change, base_pay_change,
    voluntary_termination, involuntary_termination, regrettable_termination, grade_change, company_change,
    cost_center_change, sup_org_change, work_model_change, location_change))
UNION ALL
(SELECT 'termination_reason', primary_termination_reason, count(*)
 FROM movement_counts m JOIN job_winners j ON j.employee_id = m.employee_id AND j.day = m.effective_date
 WHERE termination_count = 1 AND trim(primary_termination_reason, ' ') <> ''
 GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 15)
UNION ALL
SELECT 'regrettable', 'employees', count(DISTINCT employee_id) FROM movement_counts
WHERE regrettable_termination_count = 1

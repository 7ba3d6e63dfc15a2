-- uses: movement_counts
SELECT date_trunc('month', effective_date)::DATE AS month_start, count(DISTINCT employee_id) AS employees,
       sum(external_hire_count)::BIGINT AS hires, sum(termination_count)::BIGINT AS terminations,
       sum(promotion_process_count)::BIGINT AS promotions, sum(job_change_count)::BIGINT AS job_changes,
       sum(base_pay_change_count)::BIGINT AS pay_changes,
       sum(voluntary_termination_count)::BIGINT AS voluntary_terminations,
       sum(involuntary_termination_count)::BIGINT AS involuntary_terminations,
       hires - terminations AS net_change
FROM movement_counts GROUP BY 1

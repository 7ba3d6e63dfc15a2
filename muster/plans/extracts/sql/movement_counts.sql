-- The movement fact with all its counts.
-- uses: fact_movement_load, fact_movement_process_metrics
FROM fact_movement_load JOIN fact_movement_process_metrics USING (employee_id, effective_date)

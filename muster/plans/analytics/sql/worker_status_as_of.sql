-- uses: job_winners
WITH seen AS (
    FROM job_winners WHERE day <= DATE '2026-02-13'
), latest AS (
    FROM seen QUALIFY day = max(day) OVER (PARTITION BY employee_id)
), exits AS (
    FROM seen WHERE termination_date <= DATE '2026-02-13' QUALIFY day = max(day) OVER (PARTITION BY employee_id)
), returns AS (
    SELECT employee_id, min(s.day) AS rehire_date FROM exits e JOIN seen s USING (employee_id)
    WHERE s.day > e.day AND s.action_reason ILIKE '%rehire%' GROUP BY employee_id
)
SELECT employee_id,
       CASE WHEN e.day IS NOT NULL AND rehire_date IS NULL THEN 'Terminated'
            WHEN l.worker_status IN ('Active', 'On Leave') THEN l.worker_status
            ELSE 'Inactive' END AS status,
       CASE l.worker_status WHEN 'Active' THEN 'A' WHEN 'On Leave' THEN 'L' WHEN 'Terminated' THEN 'T' ELSE 'U' END
           AS status_code,
       e.termination_date, rehire_date,
       CASE WHEN e.primary_termination_reason LIKE 'VOL-%' THEN 'Voluntary'
            WHEN e.primary_termination_reason LIKE 'INV-%' THEN 'Involuntary'
            WHEN e.primary_termination_reason LIKE 'TER-%' THEN 'Other'
            WHEN e.day IS NOT NULL THEN 'Unknown' END AS exit_class
FROM latest l LEFT JOIN exits e USING (employee_id) LEFT JOIN returns USING (employee_id)

-- The whole job source table.
WITH marked AS (
    SELECT j.*, (SELECT min(rescinded_moment) FROM rescinded_transactions r
                 WHERE r.transaction_wid = j.transaction_wid AND idp_table = 'INT095E') AS obsolete_at
    FROM (SELECT DISTINCT * FROM worker_job WHERE trim(employee_id, ' ') <> '') j
), entered AS (
    SELECT *, max(transaction_entry_date) FILTER (obsolete_at IS NULL)
                  OVER (PARTITION BY employee_id, transaction_effective_date) AS max_entry_ts
    FROM marked
), sequenced AS (
    SELECT *, min(sequence_number) FILTER (obsolete_at IS NULL AND transaction_entry_date = max_entry_ts)
                  OVER (PARTITION BY employee_id, transaction_effective_date) AS min_seq_num,
           coalesce(obsolete_at IS NULL AND transaction_entry_date = max_entry_ts AND sequence_number = min_seq_num,
                    false) AS candidate
    FROM entered
), decided AS (
    SELECT *, candidate AND row_number() OVER (PARTITION BY employee_id, transaction_effective_date, candidate
                                               ORDER BY transaction_wid DESC, position_id DESC) = 1 AS is_winner
    FROM sequenced
)
SELECT d.*,
       coalesce((SELECT min(n.transaction_effective_date) - 1 FROM decided n
                 WHERE n.is_winner AND n.employee_id = d.employee_id
                   AND n.transaction_effective_date > d.transaction_effective_date), DATE '9999-12-31') AS end_date,
       CASE worker_status
            WHEN 'Active' THEN 'A'
            WHEN 'On Leave' THEN 'L'
            WHEN 'Terminated' THEN
                CASE WHEN pay_through_date >= DATE '2026-02-13' AND pay_through_date > termination_date THEN 'U'
                     WHEN retired THEN 'R'
                     WHEN primary_termination_reason = 'TER-DEA' THEN 'D'
                     ELSE 'T' END
            ELSE '' END AS employee_status
FROM decided d

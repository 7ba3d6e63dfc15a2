-- The whole pay source table.
SELECT *, compensation_grade_proposed AS grade_id, base_pay_proposed_amount AS base_pay,
       obsolete_at IS NULL AND row_number() OVER (
           PARTITION BY employee_id, transaction_effective_date, obsolete_at IS NULL
           ORDER BY transaction_entry_moment DESC, transaction_wid DESC) = 1 AS is_winner
FROM (
    SELECT c.*, (SELECT min(rescinded_moment) FROM rescinded_transactions r
                 WHERE r.transaction_wid = c.transaction_wid AND idp_table = 'INT098') AS obsolete_at
    FROM (SELECT DISTINCT * FROM worker_compensation WHERE trim(employee_id, ' ') <> '') c
)

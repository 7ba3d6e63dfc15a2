-- The worker history from only those entries and rescinds that were made before 2026, with its winners' ids.
-- uses: job_rows, pay_rows, worker_org_source_load
WITH withdrawn AS (
    SELECT transaction_wid, idp_table FROM rescinded_transactions WHERE rescinded_moment < DATE '2026-01-01'
), jobs AS (
    SELECT *, transaction_effective_date AS day FROM job_rows
    WHERE transaction_entry_date < DATE '2026-01-01'
      AND transaction_wid NOT IN (SELECT transaction_wid FROM withdrawn WHERE idp_table = 'INT095E')
    QUALIFY sequence_number IS NOT NULL AND row_number() OVER (
        PARTITION BY employee_id, day
        ORDER BY transaction_entry_date DESC, sequence_number NULLS LAST, transaction_wid DESC, position_id DESC) = 1
), pay AS (
    SELECT *, transaction_effective_date AS day FROM pay_rows
    WHERE transaction_entry_moment < DATE '2026-01-01'
      AND transaction_wid NOT IN (SELECT transaction_wid FROM withdrawn WHERE idp_table = 'INT098')
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, day ORDER BY transaction_entry_moment DESC, transaction_wid DESC) = 1
), candidates AS (
    SELECT *, transaction_effective_date AS day FROM worker_organization NATURAL JOIN worker_org_source_load
    WHERE transaction_entry_date < DATE '2026-01-01'
      AND transaction_wid NOT IN (SELECT transaction_wid FROM withdrawn WHERE idp_table = 'INT096')
    QUALIFY sequence_number IS NOT NULL AND rank() OVER (
        PARTITION BY employee_id, day ORDER BY transaction_entry_date DESC, sequence_number NULLS LAST) = 1
), assigned AS (
    SELECT employee_id, day, org_kind, organization_id FROM candidates WHERE org_kind IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, day, org_kind ORDER BY transaction_wid DESC, organization_id DESC) = 1
), days AS (
    SELECT employee_id, day FROM jobs UNION SELECT employee_id, day FROM pay UNION SELECT employee_id, day FROM assigned
)
SELECT d.employee_id, d.day AS effective_date,
       coalesce(lead(d.day) OVER worker - 1, DATE '9999-12-31') AS effective_date_to,
       lead(d.day) OVER worker IS NULL AS is_current_job_row,
       j.employee_status, j.active, j.position_id, j.job_profile_id, j.manager_id,
       j.supervisory_organization, j.location, j.work_model_type, p.grade_id, p.base_pay,
       co.organization_id AS company_id, cc.organization_id AS cost_center_id, so.organization_id AS sup_org_id,
       j.transaction_wid AS job_wid, j.day AS job_day, p.transaction_wid AS pay_wid
FROM days d
ASOF LEFT JOIN jobs j ON j.employee_id = d.employee_id AND j.day <= d.day
ASOF LEFT JOIN pay p ON p.employee_id = d.employee_id AND p.day <= d.day
ASOF LEFT JOIN (FROM assigned WHERE org_kind = 'company') co ON co.employee_id = d.employee_id AND co.day <= d.day
ASOF LEFT JOIN (FROM assigned WHERE org_kind = 'cost_center') cc ON cc.employee_id = d.employee_id AND cc.day <= d.day
ASOF LEFT JOIN (FROM assigned WHERE org_kind = 'supervisory') so ON so.employee_id = d.employee_id AND so.day <= d.day
WINDOW worker AS (PARTITION BY d.employee_id ORDER BY d.day)

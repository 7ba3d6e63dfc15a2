-- uses: job_rows, worker_org_source_load, pay_rows, dim_worker_job_load
WITH verdicts(code, employee_id, day, wid, obsolete_at, is_winner) AS (
    SELECT 'INT095E', employee_id, transaction_effective_date, transaction_wid, obsolete_at, is_winner FROM job_rows
    UNION ALL
    SELECT 'INT096', employee_id, transaction_effective_date, transaction_wid, obsolete_at, is_winner
    FROM worker_org_source_load
    UNION ALL
    SELECT 'INT098', employee_id, transaction_effective_date, transaction_wid, obsolete_at, is_winner FROM pay_rows
), notices AS (
    SELECT DISTINCT idp_table AS code, transaction_wid AS wid FROM rescinded_transactions
), touched AS (
    SELECT code, bool_or(is_winner) AS kept FROM verdicts GROUP BY code, employee_id, day HAVING count(obsolete_at) > 0
), first_winners AS (
    SELECT code, employee_id, min(day) AS day FROM verdicts WHERE is_winner GROUP BY ALL
)
SELECT idp_table,
       (SELECT count(*) FROM notices WHERE code = idp_table) AS rescinded_wids,
       (SELECT count(*) FROM notices ANTI JOIN verdicts USING (code, wid) WHERE code = idp_table) AS unmatched_wids,
       (SELECT count(obsolete_at) FROM verdicts WHERE code = idp_table) AS obsolete_rows,
       (SELECT count(obsolete_at) FROM verdicts WHERE code = idp_table AND is_winner) AS rescinded_winners,
       (SELECT count(*) FROM touched WHERE code = idp_table AND kept) AS dates_kept,
       (SELECT count(*) FROM touched WHERE code = idp_table AND NOT kept) AS dates_lost,
       (SELECT count(*) FROM dim_worker_job_load)
           - (SELECT count(*) FROM dim_worker_job_load JOIN first_winners USING (employee_id)
              WHERE code = idp_table AND day <= effective_date) AS uncovered_rows
FROM unnest(['INT095E', 'INT096', 'INT098']) t(idp_table)

-- uses: history_at_new_year, dim_worker_job_load, job_winners, pay_winners
WITH runs AS (
    SELECT 1 AS run, * FROM history_at_new_year
    UNION ALL
    SELECT 2, h.*, j.transaction_wid, j.day, p.transaction_wid
    FROM dim_worker_job_load h
    ASOF LEFT JOIN job_winners j ON j.employee_id = h.employee_id AND j.day <= h.effective_date
    ASOF LEFT JOIN pay_winners p ON p.employee_id = h.employee_id AND p.day <= h.effective_date
), attributes AS (
    SELECT DISTINCT employee_id, transaction_wid AS wid, transaction_effective_date AS day, position_id, action_reason,
           list_value(UNPACK(coalesce(COLUMNS(lambda c: c NOT LIKE 'transaction%')::VARCHAR, ''))) AS content
    FROM worker_job
), pay_attributes AS (
    SELECT DISTINCT employee_id, transaction_wid AS wid, rtrim(concat_ws(chr(1), UNPACK(coalesce(
               COLUMNS(lambda c: c NOT SIMILAR TO 'transaction.*|employee_id')::VARCHAR, ''))), chr(1)) AS content
    FROM worker_compensation
), changed AS (
    SELECT *, if(COLUMNS('^(sup_org_id|grade_id|job_profile_id|position_id|work_model_type)$') IS DISTINCT FROM
                 lag(COLUMNS('^(sup_org_id|grade_id|job_profile_id|position_id|work_model_type)$')) OVER worker,
                 [effective_date, if(COLUMNS('^(sup_org_id|grade_id|job_profile_id|position_id|work_model_type)$')
                                     IS NULL, DATE '0001-01-01', effective_date)], NULL) AS "since_\0"
    FROM runs WINDOW worker AS (PARTITION BY run, employee_id ORDER BY effective_date)
), entered AS (
    SELECT COLUMNS(lambda c: c NOT LIKE 'since%'),
           (max(COLUMNS('since.*')) OVER (PARTITION BY run, employee_id ORDER BY effective_date))[2] AS "\0"
    FROM changed
), tracked AS (
    SELECT e.*, a.action_reason, e.core || coalesce(a.content, []) || [coalesce(p.content, '')] AS content
    FROM (
        SELECT *, list_value(UNPACK(coalesce(COLUMNS(* EXCLUDE (run, job_wid, job_day, pay_wid))::VARCHAR, ''))) AS core
        FROM entered
    ) e
    LEFT JOIN attributes a
      ON a.employee_id = e.employee_id AND a.wid = job_wid AND a.day = job_day AND a.position_id = e.position_id
    LEFT JOIN pay_attributes p ON p.employee_id = e.employee_id AND p.wid = pay_wid
), believed AS (
    FROM tracked WHERE run = 1
), known AS (
    FROM tracked WHERE run = 2
), versions AS (
    SELECT *, DATE '2000-01-01' AS valid_from, content IN (SELECT content FROM known) AS is_current FROM believed
    UNION ALL
    SELECT *, DATE '2026-02-13', true FROM known ANTI JOIN believed USING (content)
)
SELECT employee_id, effective_date, valid_from,
       CASE WHEN is_current THEN DATE '9999-12-31' ELSE DATE '2026-02-12' END AS valid_to, is_current,
       effective_date_to, employee_status, job_profile_id, location, grade_id, base_pay, cost_center_id, action_reason
FROM versions

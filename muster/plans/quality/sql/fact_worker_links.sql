-- uses: dim_worker_job_load, dim_worker_status_load, fact_headcount_restatement, dim_supervisory_org_load
-- uses: dim_reference_load, latest_reference, dim_worker_profile_load, dim_report_to_load
WITH facts AS (
    SELECT 'movement' AS fact_name, employee_id, effective_date AS fact_date FROM dim_worker_job_load
    UNION ALL SELECT 'headcount', employee_id, snapshot_date FROM fact_headcount_restatement
), linked AS (
    SELECT f.*, j.effective_date AS job_row_date, s.effective_date AS status_row_date,
           o.department_id AS supervisory_org_id, m.ref_id AS matrix_org_id, m.valid_from AS matrix_version,
           w.age_band, r.chain_length
    FROM facts f
    JOIN dim_worker_job_load j
      ON j.employee_id = f.employee_id AND fact_date BETWEEN j.effective_date AND j.effective_date_to
    LEFT JOIN dim_worker_status_load s
      ON s.employee_id = f.employee_id AND fact_date BETWEEN s.effective_date AND s.effective_date_to
    LEFT JOIN dim_supervisory_org_load o ON o.department_id = j.sup_org_id
    LEFT JOIN latest_reference p ON p.feed = 'job_profile' AND p.ref_id = j.job_profile_id
    LEFT JOIN dim_reference_load m
      ON m.feed = 'matrix_organization' AND m.ref_id = p.job_matrix AND fact_date BETWEEN m.valid_from AND m.valid_to
    LEFT JOIN dim_worker_profile_load w ON w.worker_id = f.employee_id
    LEFT JOIN dim_report_to_load r ON r.employee_id = f.employee_id
)
SELECT *, lag(COLUMNS('.*_(row_date|org_id|version|length)')) OVER (
    PARTITION BY fact_name, employee_id, if(fact_name = 'headcount', fact_date, NULL) ORDER BY fact_date) AS "prior_\0"
FROM linked

WITH listed AS (
    FROM reference_feeds QUALIFY dt = max(dt) OVER (PARTITION BY feed)
), profiled AS (
    SELECT worker_id FROM worker_profile QUALIFY dt = max(dt) OVER ()
), strays(check_name, value) AS (
    SELECT 'comp_wids', * FROM (SELECT transaction_wid FROM worker_job
        EXCEPT SELECT transaction_wid FROM worker_compensation)
    UNION ALL
    SELECT 'comp_wids', * FROM (SELECT transaction_wid FROM worker_compensation
        EXCEPT SELECT transaction_wid FROM worker_job)
    UNION ALL
    SELECT 'org_wids', * FROM (SELECT transaction_wid FROM worker_organization
        EXCEPT SELECT transaction_wid FROM worker_job)
    UNION ALL
    SELECT 'rescinded_wids', * FROM (
        SELECT transaction_wid FROM rescinded_transactions EXCEPT SELECT transaction_wid FROM worker_job
        EXCEPT SELECT transaction_wid FROM worker_organization EXCEPT SELECT transaction_wid FROM worker_compensation)
    UNION ALL SELECT 'employees', * FROM (SELECT employee_id FROM worker_job EXCEPT FROM profiled)
    UNION ALL SELECT 'employees', * FROM (FROM profiled EXCEPT SELECT employee_id FROM worker_job)
    UNION ALL
    SELECT 'job_profiles', * FROM (
        SELECT job_profile_id FROM worker_job EXCEPT SELECT ref_id FROM listed WHERE feed = 'job_profile')
    UNION ALL
    SELECT 'companies', * FROM (
        SELECT organization_id FROM worker_organization WHERE organization_type = 'Company'
        EXCEPT SELECT ref_id FROM listed WHERE feed = 'company')
    UNION ALL
    SELECT 'cost_centers', * FROM (
        SELECT organization_id FROM worker_organization
        WHERE organization_type IN ('Cost Centre', 'Cost Center', 'Cost_Center')
        EXCEPT SELECT ref_id FROM listed WHERE feed = 'cost_center')
    UNION ALL
    SELECT 'locations', * FROM (SELECT location FROM worker_job
        EXCEPT SELECT ref_name FROM listed WHERE feed = 'location')
), measured(check_name, violations) AS (
    SELECT name, (SELECT count(*) FROM strays WHERE check_name = name AND value <> '')
    FROM unnest(['comp_wids', 'org_wids', 'rescinded_wids', 'employees',
                 'job_profiles', 'companies', 'cost_centers', 'locations']) t(name)
    UNION ALL SELECT 'org_rows', abs((SELECT count(*) FROM worker_organization) - 3 * count(*)) FROM worker_job
    UNION ALL SELECT 'comp_rows', abs((SELECT count(*) FROM worker_compensation) - count(*)) FROM worker_job
    UNION ALL SELECT 'before_founding', count(*) FROM worker_job WHERE transaction_effective_date < DATE '2016-02-13'
)
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status FROM measured

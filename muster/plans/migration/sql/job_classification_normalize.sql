-- uses: latest_reference
SELECT ref_id AS job_profile_id,
       printf('JC_%04d', row_number() OVER (ORDER BY load_seq)) AS job_classification_id,
       md5(to_json([ref_id])::VARCHAR) AS job_classification_wid, ref_name AS job_classification_name,
       printf('JCG_%04d', dense_rank() OVER (ORDER BY first_seen)) AS job_classification_group_id,
       job_classification_group_name
FROM (
    SELECT *, first_value(load_seq) OVER same_group AS first_seen,
           first_value(job_family_group_name) OVER same_group AS job_classification_group_name
    FROM latest_reference WHERE feed = 'job_profile'
    WINDOW same_group AS (PARTITION BY job_family_group ORDER BY load_seq)
)

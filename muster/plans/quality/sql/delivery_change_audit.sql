-- uses: profile_deliveries
WITH days AS (
    SELECT dt, lead(dt) OVER (ORDER BY dt) AS next_dt FROM (SELECT DISTINCT dt FROM worker_profile)
), held AS (
    SELECT dt, worker_id, list_value(UNPACK(coalesce(COLUMNS(* EXCLUDE (load_seq, dt, worker_id)), ''))) AS content
    FROM profile_deliveries
), earlier AS (
    SELECT next_dt AS dt, worker_id, content AS old FROM held JOIN days USING (dt) WHERE next_dt IS NOT NULL
), later AS (
    SELECT dt, worker_id, content AS new FROM held WHERE dt > (SELECT min(dt) FROM days)
)
SELECT dt, worker_id, CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END
    AS change_type,
       CASE WHEN change_type = 'changed' THEN array_to_string(list_filter(
           ['worker_wid', 'date_of_birth', 'gender', 'race_ethnicity', 'generation', 'indigenous', 'legal_first_name',
            'last_name', 'preferred_full_name', 'primary_work_email_address', 'home_addres_postal_code',
            'home_address_city', 'home_address_country', 'preferred_language', 'admin_fte', 'indigenous_2'],
           lambda name, place: old[place] <> new[place]), '|') END AS changed_columns
FROM earlier FULL JOIN later USING (dt, worker_id)
WHERE old IS DISTINCT FROM new

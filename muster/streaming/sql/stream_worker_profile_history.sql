-- uses: profile_deliveries
WITH days AS (
    SELECT DISTINCT dt FROM worker_profile
), held AS (
    SELECT *, list_value(UNPACK(coalesce(COLUMNS(* EXCLUDE (load_seq, dt)), ''))) AS content FROM profile_deliveries
), ended AS (
    SELECT h.*, min(d.dt) FILTER (same.dt IS NULL) AS closed_on
    FROM held h
    LEFT JOIN days d ON d.dt > h.dt
    LEFT JOIN held same ON same.dt = d.dt AND same.content = h.content
    GROUP BY ALL
)
SELECT worker_id, CASE WHEN dt = (SELECT min(dt) FROM days) THEN DATE '2000-01-01' ELSE dt END AS valid_from,
       coalesce(closed_on - 1, DATE '9999-12-31') AS valid_to, closed_on IS NULL AS is_current,
       preferred_full_name, home_address_city, preferred_language
FROM ended
QUALIFY dt = min(dt) OVER (PARTITION BY worker_id, closed_on)

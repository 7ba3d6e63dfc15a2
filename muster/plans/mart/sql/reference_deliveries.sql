-- One row per reference feed, delivery and key.
SELECT * FROM (SELECT *, dt = max(dt) OVER (PARTITION BY feed) AS is_latest FROM reference_feeds)
WHERE trim(ref_id, ' ') <> ''
QUALIFY load_seq = max(load_seq) OVER (PARTITION BY feed, dt, ref_id)

-- uses: fact_headcount_restatement, latest_reference
WITH placed AS (
    SELECT snapshot_date, if(trim(hierarchy, ' ') <> '', string_split(hierarchy, ' > '), ['Unknown']) AS pieces
    FROM fact_headcount_restatement LEFT JOIN latest_reference ON feed = 'cost_center' AND ref_id = cost_center_id
    WHERE headcount = 1
)
SELECT snapshot_date, array_to_string(pieces[1:depth], ' > ') AS node_path, depth::INTEGER AS node_level,
       count(*) AS headcount
FROM (SELECT *, generate_subscripts(pieces, 1) AS depth FROM placed)
GROUP BY ALL

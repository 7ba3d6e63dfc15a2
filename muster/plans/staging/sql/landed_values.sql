-- One row per loaded value, and one with a null value for each column of a header.
-- uses: landed_lines
SELECT feed, dt, outcome = 'loaded' AS loaded, column_name, CASE WHEN loaded THEN nullif(field, '') END AS value
FROM (
    SELECT feed, dt, outcome, unnest(names) AS column_name, unnest(fields) AS field
    FROM landed_lines WHERE outcome IN ('header', 'loaded')
)

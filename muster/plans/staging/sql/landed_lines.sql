-- Every landed line with its fields, its file's column names and its outcome.
-- Fields are bitten off the front of the line one at a time; `rest` is null after the last.
WITH RECURSIVE files AS (
    SELECT feed, dt, file_name, min(line_no) AS header_line_no,
           CASE WHEN contains(arg_min(line_text, line_no), '|') THEN '|' ELSE ',' END AS delimiter
    FROM feed_lines GROUP BY ALL
), bites AS (
    SELECT feed, dt, file_name, line_no, delimiter, line_text AS rest, []::VARCHAR[] AS fields, false AS unclosed
    FROM feed_lines JOIN files USING (feed, dt, file_name)
    UNION ALL
    SELECT feed, dt, file_name, line_no, delimiter,
           CASE WHEN contains(tail, delimiter) AND NOT never_ends THEN tail[strpos(tail, delimiter) + 1:] END,
           list_append(fields, regexp_replace(in_quotes[2:-2], '(?s)\\(.)', '\1', 'g')
               || split_part(tail, delimiter, 1)),
           never_ends
    FROM (
        SELECT *, regexp_extract(rest, '(?s)^"([^"\\]|\\.)*"') AS in_quotes, rest[length(in_quotes) + 1:] AS tail,
               starts_with(rest, '"') AND in_quotes = '' AS never_ends
        FROM bites WHERE rest IS NOT NULL
    )
), split AS (
    FROM bites WHERE rest IS NULL
), names AS (
    SELECT feed, dt, file_name, generate_subscripts(fields, 1) AS place,
           regexp_replace(lower(trim(unnest(fields), ' ')), '[-/ ]', '_', 'g') AS name
    FROM split JOIN files USING (feed, dt, file_name) WHERE line_no = header_line_no
), headers AS (
    SELECT feed, dt, file_name, list(CASE WHEN n > 1 THEN name || '_' || n ELSE name END ORDER BY place) AS names
    FROM (SELECT *, row_number() OVER (PARTITION BY feed, dt, file_name, name ORDER BY place) AS n FROM names)
    GROUP BY ALL
)
SELECT feed, dt, file_name, line_no, line_text, fields, names,
       CASE WHEN line_no = header_line_no THEN 'header'
            WHEN line_text = '' THEN 'empty'
            WHEN unclosed OR len(fields) <> len(names) THEN 'malformed'
            ELSE 'loaded' END AS outcome,
       CASE WHEN unclosed THEN 'unclosed_quote'
            WHEN len(fields) < len(names) THEN 'too_few_fields'
            WHEN len(fields) > len(names) THEN 'too_many_fields' END AS reason
FROM feed_lines
JOIN split USING (feed, dt, file_name, line_no)
JOIN files USING (feed, dt, file_name)
JOIN headers USING (feed, dt, file_name)

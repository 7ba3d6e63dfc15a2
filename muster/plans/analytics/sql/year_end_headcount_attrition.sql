-- uses: job_winners
SELECT *, 100 * terminations / greatest(headcount, 1) AS attrition_percent
FROM (
    SELECT y::INTEGER AS calendar_year,
           (SELECT count(*) FROM job_winners WHERE active AND make_date(y, 12, 31) BETWEEN day AND end_date)
               AS headcount,
           (SELECT count(*) FROM job_winners WHERE year(day) = y AND action = 'Hire') AS hires,
           (SELECT count(*) FROM job_winners WHERE year(day) = y AND action = 'Termination') AS terminations
    FROM range(2016, 2027) t(y)
)

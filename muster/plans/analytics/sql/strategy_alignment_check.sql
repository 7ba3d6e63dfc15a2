WITH answers AS (
    SELECT * FROM engagement_responses
    WHERE trim(employee_id, ' ') <> ''
      AND dimension IN ('Purpose', 'Manager Support', 'Growth', 'Recognition', 'Workload')
    QUALIFY response_id = max(response_id) OVER (PARTITION BY employee_id, survey_year, dimension)
), engagement AS (
    SELECT business_unit, survey_year, avg(score) AS engagement
    FROM answers JOIN (SELECT DISTINCT employee_id, business_unit FROM core_hr_employees) USING (employee_id)
    WHERE score BETWEEN 0 AND 100 GROUP BY ALL
), yearly AS (
    SELECT e.business_unit, y, any_value(engagement) AS engagement,
           count(*) FILTER (hire_date <= make_date(y, 12, 31)
                            AND coalesce(termination_date > make_date(y, 12, 31), true)) AS headcount,
           count(*) FILTER (year(hire_date) = y) AS hires,
           100 * count(*) FILTER (year(termination_date) = y) / nullif(headcount, 0) AS attrition
    FROM (SELECT *, unnest([2023, 2025]) AS y FROM core_hr_employees) e
    LEFT JOIN engagement s ON s.business_unit IS NOT DISTINCT FROM e.business_unit AND survey_year = y
    GROUP BY e.business_unit, y
)
SELECT a.business_unit,
       CASE WHEN a.business_unit IN ('Digital Platforms', 'Asset Care', 'Retail Services') THEN 'growth'
            WHEN a.business_unit = 'Field Network' THEN 'reduce' ELSE 'maintain' END AS intent,
       100 * (b.headcount - a.headcount) / nullif(a.headcount, 0) AS headcount_change_percent,
       100 * (b.hires - a.hires) / nullif(a.hires, 0) AS hiring_change_percent,
       b.attrition - a.attrition AS attrition_change, b.engagement - a.engagement AS engagement_change,
       len(list_filter([headcount_change_percent, hiring_change_percent, -attrition_change, engagement_change],
                       lambda x: x < -1e-9))::INTEGER AS worsened_metrics,
       intent = 'growth' AND worsened_metrics >= 2 AS misaligned
FROM yearly a JOIN yearly b ON a.business_unit IS NOT DISTINCT FROM b.business_unit AND a.y < b.y

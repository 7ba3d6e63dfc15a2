-- uses: movement_counts, dim_day_load
SELECT fiscal_year_num AS fiscal_year, fiscal_quarter_num AS fiscal_quarter,
       count(*) AS movements, sum(hire_count)::BIGINT AS hires, sum(termination_count)::BIGINT AS terminations,
       sum(promotion_count)::BIGINT AS promotions,
       count(*) FILTER (is_weekend) AS on_weekends, count(*) FILTER (is_canada_holiday OR is_us_holiday) AS on_holidays
FROM movement_counts LEFT JOIN dim_day_load ON calendar_date = effective_date GROUP BY 1, 2

-- uses: pay_winners
SELECT p.employee_id, p.day AS effective_date, p.base_pay, o.base_pay AS prior_base_pay,
       (p.base_pay - o.base_pay)::DECIMAL(20,4) AS change_amount,
       100 * change_amount::DOUBLE / nullif(o.base_pay, 0) AS change_percent,
       p.base_pay::DOUBLE / nullif(p.pay_range_midpoint, 0) AS compa_ratio
FROM pay_winners p ASOF LEFT JOIN pay_winners o ON o.employee_id = p.employee_id AND o.day < p.day

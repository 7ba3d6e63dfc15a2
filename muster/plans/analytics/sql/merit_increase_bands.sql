SELECT increase_band, count(*) AS increase_count
FROM compensation_change_transactions
JOIN (VALUES ('< 2%', NULL, 2), ('2-3%', 2, 3), ('3-4%', 3, 4), ('4-5%', 4, 5), ('5%+', 5, NULL))
    bands(increase_band, low, high)
    ON (base_change_percent >= low) IS NOT FALSE AND (high IS NULL OR base_change_percent < high)
WHERE transaction_type = 'Merit Increase' AND effective_date >= DATE '2026-01-01'
GROUP BY increase_band

-- uses: current_pay
WITH bounds AS (
    SELECT if(min(base_pay) = max(base_pay), 0.5, 0) AS margin,
           min(base_pay) - margin AS low, max(base_pay) + margin AS high
    FROM current_pay HAVING count(*) > 0
), bins AS (
    SELECT n::INTEGER AS bin_no, low + (high - low) * (bin_no - 1) * 0.02
        AS first, low + (high - low) * bin_no * 0.02 AS last
    FROM bounds, range(1, 51) t(n)
)
SELECT bin_no, first::DOUBLE AS bin_start, last::DOUBLE AS bin_end, count(base_pay) AS worker_count
FROM bins LEFT JOIN current_pay ON base_pay >= first AND (base_pay < last OR bin_no = 50)
GROUP BY ALL

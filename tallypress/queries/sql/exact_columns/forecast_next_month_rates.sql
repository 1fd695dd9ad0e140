-- uses: cells
SELECT org_code, ind_code,
    arg_max(numerator / denominator, ach_date) FILTER (ach_date < DATE '2025-02-28') AS last_rate,
    max(numerator / denominator) FILTER (ach_date = DATE '2025-02-28') AS actual_rate
FROM cells WHERE denominator >= 20 AND numerator BETWEEN 0 AND denominator
GROUP BY org_code, ind_code HAVING last_rate IS NOT NULL

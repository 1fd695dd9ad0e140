-- uses: cells
SELECT org_code,
    avg(numerator / denominator) FILTER (ind_code = 'BRW11') AS rate_brw11,
    avg(numerator / denominator) FILTER (ind_code = 'BRW12') AS rate_brw12,
    avg(numerator / denominator) FILTER (ind_code = 'SNS31') AS rate_sns31,
    avg(numerator / denominator) FILTER (ind_code = 'SLR42') AS rate_slr42
FROM cells WHERE denominator > 0 AND numerator BETWEEN 0 AND denominator
GROUP BY org_code HAVING rate_brw11 + rate_brw12 + rate_sns31 + rate_slr42 IS NOT NULL

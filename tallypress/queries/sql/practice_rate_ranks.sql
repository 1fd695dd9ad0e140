-- uses: cells
SELECT *, rank() OVER (PARTITION BY ach_date, ind_code ORDER BY rate DESC) AS rate_rank,
    count(*) OVER peers AS peer_count,
    (rank() OVER (PARTITION BY ach_date, ind_code ORDER BY rate) - 1) / count(*) OVER peers AS share_below,
    median(rate) OVER peers AS median_rate
FROM (
    SELECT org_code, ach_date, ind_code, numerator / denominator AS rate
    FROM cells WHERE denominator >= 10 AND numerator BETWEEN 0 AND denominator
)
WINDOW peers AS (PARTITION BY ach_date, ind_code)

-- uses: cells
SELECT *, numerator / denominator AS raw_rate, avg(raw_rate) OVER (PARTITION BY ach_date, ind_code) AS prior_mean
FROM cells WHERE denominator BETWEEN 1 AND 1000000000 AND numerator BETWEEN 0 AND denominator

-- uses: cells
WITH compared AS (
    SELECT *, (SELECT arg_max(e.denominator, e.ach_date) FROM cells e WHERE e.org_code = c.org_code
        AND e.ind_code = c.ind_code AND e.ach_date < c.ach_date AND e.denominator IS NOT NULL) AS previous_denominator
    FROM cells c
)
SELECT org_code, ach_date, ind_code, problem, numerator, denominator, previous_denominator
FROM (
    SELECT *, 'negative' AS problem FROM compared WHERE numerator < 0 OR denominator < 0
    UNION ALL SELECT *, 'numerator_above_denominator' FROM compared WHERE numerator > denominator
    UNION ALL SELECT *, 'no_denominator' FROM compared WHERE numerator IS NOT NULL AND denominator IS NULL
    UNION ALL SELECT *, 'tenfold_jump' FROM compared
        WHERE previous_denominator >= 10 AND denominator >= 10 * previous_denominator
)

-- uses: cells
WITH marked AS (
    SELECT *, coalesce(last_day(lag(ach_date) OVER w + 1) = ach_date AND lag(numerator) OVER w = numerator
        AND lag(denominator) OVER w = denominator, false) AS continues
    FROM cells WHERE ach_date = last_day(ach_date) AND numerator > 0 AND denominator >= 10
    WINDOW w AS (PARTITION BY org_code, ind_code ORDER BY ach_date)
)
SELECT org_code, ind_code, min(ach_date) AS first_date, max(ach_date) AS last_date, count(*) AS month_count,
    numerator, denominator
FROM (SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY org_code, ind_code ORDER BY ach_date) AS run FROM marked)
GROUP BY org_code, ind_code, run, numerator, denominator HAVING count(*) >= 3

-- uses: cells
WITH known AS (FROM cells WHERE ach_date = last_day(ach_date) AND denominator >= 0),
shown AS (SELECT org_code, ind_code, ach_date FROM known WHERE ach_date <> DATE '2024-11-30'),
spanned AS (
    SELECT org_code, ind_code,
        last_day(unnest(generate_series(date_trunc('month', min(ach_date)), max(ach_date), INTERVAL 1 MONTH))) AS ach_date
    FROM shown GROUP BY org_code, ind_code
)
SELECT org_code, ind_code, ach_date, denominator AS actual
FROM (FROM spanned EXCEPT FROM shown) LEFT JOIN known USING (org_code, ind_code, ach_date)

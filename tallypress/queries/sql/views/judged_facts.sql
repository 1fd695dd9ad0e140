-- uses: coded_facts
-- Each fact once, with whether the rules of its own date mask it.
SELECT *,
    (pca_count = 1 AND (is_pca OR measure = 'Denominator')
        AND bool_or(measure = 'Denominator' AND value < 2) OVER g AND bool_or(is_pca AND value > 0) OVER g)
    OR (pca_count > 1 AND is_pca AND bool_or(measure = 'Denominator' AND value = 0) OVER g
        AND count(DISTINCT CASE WHEN is_pca AND mean <> 0 THEN measure END) OVER g = 1) AS masked
FROM (
    SELECT *,
        count(DISTINCT CASE WHEN is_pca THEN measure END) OVER (PARTITION BY ach_date, ind_code) AS pca_count,
        avg(value) OVER (PARTITION BY org_code, ach_date, ind_code, measure) AS mean
    FROM coded_facts
)
WINDOW g AS (PARTITION BY org_code, ach_date, ind_code)

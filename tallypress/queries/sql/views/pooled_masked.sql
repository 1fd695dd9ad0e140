-- uses: coded_facts, measure_entries
SELECT org_code, ach_date, ind_code, measure,
    CASE WHEN pca_count = 1 AND (is_pca OR measure = 'Denominator')
            AND bool_or(measure = 'Denominator' AND value < 2) OVER g
            AND bool_or(is_pca AND value > 0) OVER g THEN '*'
        WHEN pca_count > 1 AND measure_type = 'PCA' AND bool_or(measure = 'Denominator' AND value = 0) OVER g
            AND count(DISTINCT CASE WHEN is_pca AND mean <> 0 THEN measure END) OVER g = 1 THEN '*'
        ELSE value::VARCHAR END AS shown,
    measure_type
FROM (
    SELECT f.*, e.measure_type,
        count(DISTINCT CASE WHEN is_pca THEN measure END) OVER (PARTITION BY ind_code) AS pca_count,
        avg(value) OVER (PARTITION BY org_code, ind_code, measure) AS mean
    FROM coded_facts f LEFT JOIN measure_entries e ON f.measure = e.code
)
WINDOW g AS (PARTITION BY org_code, ind_code)

-- uses: register_rows, measure_entries, pca_codes
-- The release of the facts in "runs", each edition and run by itself.
WITH named AS (
    SELECT edition, f.run, ach_date, value,
        coalesce(org_code, 'UNALLOCATED') AS practice_code, coalesce(n.name, 'UNALLOCATED') AS practice_name,
        coalesce(quality_service, 'UNALLOCATED') AS quality_service,
        coalesce(ind_code, 'UNALLOCATED') AS ind_code, coalesce(measure, 'UNALLOCATED') AS measure
    FROM runs f
    LEFT JOIN (
        SELECT DISTINCT run, code, name
        FROM register_rows JOIN (SELECT DISTINCT run FROM runs) ON run BETWEEN first_day AND last_day
    ) n ON f.org_code = n.code AND f.run = n.run
), typed AS (
    SELECT f.*, e.measure_type, measure IN (SELECT code FROM pca_codes) AS is_pca,
        count(DISTINCT CASE WHEN measure_type = 'PCA' THEN measure END)
            OVER (PARTITION BY edition, run, ind_code) AS pca_count,
        avg(value) OVER (PARTITION BY edition, run, practice_code, ind_code, measure) AS mean
    FROM named f LEFT JOIN measure_entries e ON f.measure = e.code
), judged AS (
    SELECT *,
        (pca_count = 1 AND (is_pca OR measure = 'Denominator')
            AND bool_or(measure = 'Denominator' AND value < 2) OVER g AND bool_or(is_pca AND value > 0) OVER g)
        OR (pca_count > 1 AND measure_type = 'PCA' AND bool_or(measure = 'Denominator' AND value = 0) OVER g
            AND count(DISTINCT CASE WHEN is_pca AND mean <> 0 THEN measure END) OVER g = 1) AS masked
    FROM typed
    WINDOW g AS (PARTITION BY edition, run, practice_code, ind_code)
)
SELECT edition, run, practice_code, practice_name, quality_service, strftime(ach_date, '%d/%m/%Y') AS ach_date,
    ind_code, measure, CASE WHEN masked THEN '*' ELSE value::VARCHAR END AS value
FROM judged f
WHERE measure_type IS DISTINCT FROM 'Exclusion'
    AND NOT EXISTS (
        SELECT 1 FROM removal_rules r
        WHERE (kind = 'indicator' AND r.ind_code = f.ind_code) OR (kind = 'measure' AND r.measure = f.measure)
            OR (kind = 'pair' AND r.ind_code = f.ind_code AND r.measure = f.measure)
    )

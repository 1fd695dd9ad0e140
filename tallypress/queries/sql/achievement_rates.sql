-- uses: conformed, pca_codes
SELECT org_code, ach_date, ind_code, sum(value) FILTER (measure = 'Numerator')::BIGINT AS numerator,
    sum(value) FILTER (measure = 'Denominator')::BIGINT AS denominator,
    coalesce(sum(value) FILTER (is_pca), 0)::BIGINT AS pca_total,
    CASE WHEN denominator > 0 THEN numerator / denominator END AS achievement_rate,
    CASE WHEN denominator + pca_total > 0 THEN pca_total / (denominator + pca_total) END AS pca_rate
FROM (
    SELECT DISTINCT org_code, ach_date, ind_code, measure, value, measure IN (SELECT code FROM pca_codes) AS is_pca
    FROM conformed WHERE ind_code IS NOT NULL
)
GROUP BY org_code, ach_date, ind_code HAVING denominator IS NOT NULL

-- uses: coded_facts
SELECT ach_date, ind_code, count(DISTINCT measure) FILTER (is_pca) AS pca_count,
    CASE pca_count WHEN 0 THEN 'none' WHEN 1 THEN 'single' ELSE 'multiple' END AS masking_rule,
    (SELECT count(DISTINCT short_code) FROM metadata WHERE indicator_id = ind_code AND measure_type = 'PCA')
        AS dictionary_pca_count
FROM coded_facts GROUP BY ach_date, ind_code

-- uses: judged_facts
SELECT org_code, ach_date, ind_code, min(measure) FILTER (is_pca) AS pca_measure,
    min(value) FILTER (measure = 'Denominator') AS lowest_denominator, max(value) FILTER (is_pca) AS highest_pca,
    count(*) AS masked_rows
FROM judged_facts WHERE masked AND pca_count = 1 GROUP BY ALL

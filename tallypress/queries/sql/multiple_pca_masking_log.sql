-- uses: judged_facts
SELECT org_code, ach_date, ind_code, min(measure) FILTER (mean <> 0) AS pca_measure,
    min(mean) FILTER (mean <> 0) AS pca_mean, count(*) AS masked_rows
FROM judged_facts WHERE masked AND pca_count > 1 GROUP BY ALL

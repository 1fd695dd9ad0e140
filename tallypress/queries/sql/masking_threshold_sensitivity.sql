-- uses: judged_facts
SELECT ach_date, ind_code, threshold, count(*) AS org_count, count(*) FILTER (hidden) AS masked_orgs,
    coalesce(sum(maskable) FILTER (hidden), 0)::BIGINT AS masked_rows
FROM (
    SELECT ach_date, ind_code, threshold, org_code, count(*) FILTER (is_pca OR measure = 'Denominator') AS maskable,
        bool_or(measure = 'Denominator' AND value < threshold) AND bool_or(is_pca AND value > 0) AS hidden
    FROM (SELECT *, unnest([2, 3, 5, 8, 10]) AS threshold FROM judged_facts WHERE pca_count = 1)
    GROUP BY ALL
)
GROUP BY ALL

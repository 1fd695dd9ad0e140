-- uses: judged_facts
SELECT ach_date, ind_code, measure, sum(value)::BIGINT AS true_total,
    coalesce(sum(value) FILTER (NOT masked), 0)::BIGINT AS visible_total, count(*) FILTER (masked) AS masked_rows,
    (true_total - visible_total) / nullif(true_total, 0) AS hidden_share
FROM judged_facts WHERE is_pca OR measure = 'Denominator' GROUP BY ach_date, ind_code, measure

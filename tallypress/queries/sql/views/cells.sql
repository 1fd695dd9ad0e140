-- uses: old_facts
SELECT org_code, ach_date, ind_code,
    sum(value) FILTER (measure = 'Numerator')::BIGINT AS numerator,
    sum(value) FILTER (measure = 'Denominator')::BIGINT AS denominator
FROM old_facts
WHERE org_code IS NOT NULL AND ind_code IS NOT NULL
GROUP BY ALL

-- uses: cells
WITH RECURSIVE links AS (
    SELECT old_code AS here, new_code AS there FROM code_history UNION SELECT new_code, old_code FROM code_history
), reached AS (
    SELECT here AS org_code, here AS origin FROM links
    UNION
    SELECT there, origin FROM reached JOIN links ON org_code = here WHERE origin < there
), members AS (
    SELECT org_code, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS size
    FROM reached GROUP BY org_code
)
SELECT coalesce(family, org_code) AS family_code, ach_date, ind_code, coalesce(size, 1) AS family_size,
    count(*) AS org_count, sum(numerator)::BIGINT AS numerator, sum(denominator)::BIGINT AS denominator
FROM cells LEFT JOIN members USING (org_code)
WHERE numerator IS NOT NULL AND denominator IS NOT NULL
GROUP BY ALL

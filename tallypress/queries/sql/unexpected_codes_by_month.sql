-- uses: coded_facts, metadata
WITH sent AS (
    SELECT ach_date, org_code, 'indicator' AS code_kind, ind_code AS code,
        EXISTS (SELECT 1 FROM metadata WHERE indicator_id = ind_code) AS known
    FROM coded_facts
    UNION ALL
    SELECT ach_date, org_code, 'measure', measure, EXISTS (SELECT 1 FROM metadata WHERE code = measure)
    FROM coded_facts
)
SELECT ach_date, code_kind, code, count(*) AS row_count, count(DISTINCT org_code) AS org_count
FROM sent WHERE NOT known GROUP BY ALL
UNION ALL
SELECT ach_date, code_kind, 'No Issues', 0, 0 FROM sent GROUP BY ach_date, code_kind HAVING bool_and(known)

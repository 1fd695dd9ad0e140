-- uses: conformed, metadata
WITH sent AS (
    SELECT ach_date, 'indicator' AS code_kind, ind_code AS code FROM conformed
    UNION SELECT ach_date, 'measure', measure FROM conformed
), known AS (
    SELECT 'indicator' AS code_kind, indicator_id AS code FROM metadata UNION SELECT 'measure', code FROM metadata
), checks AS (SELECT DISTINCT ach_date, code_kind FROM sent),
absent AS (
    SELECT ach_date, code_kind, code FROM checks JOIN known USING (code_kind) WHERE code IS NOT NULL EXCEPT FROM sent
)
SELECT c.ach_date, c.code_kind, coalesce(a.code, 'No Issues') AS code,
    (SELECT max(s.ach_date) FROM sent s WHERE s.code_kind = c.code_kind AND s.code = a.code
        AND s.ach_date < c.ach_date) AS last_seen
FROM checks c LEFT JOIN absent a ON c.ach_date = a.ach_date AND c.code_kind = a.code_kind

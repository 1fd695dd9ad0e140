-- uses: conformed, metadata, logged_checks
WITH sent AS (
    SELECT 'indicators' AS kind, coalesce(ind_code, 'UNALLOCATED') AS code FROM conformed
    UNION SELECT 'measures', coalesce(measure, 'UNALLOCATED') FROM conformed
), known AS (
    SELECT 'indicators' AS kind, indicator_id AS code FROM metadata UNION SELECT 'measures', code FROM metadata
), findings AS (
    SELECT 'unexpected_' || kind AS check_name, code FROM (FROM sent EXCEPT FROM known)
    UNION ALL SELECT 'missing_' || kind, code FROM (FROM known EXCEPT FROM sent)
)
SELECT check_name, DATE '2025-12-01' AS run_date, code FROM findings
UNION ALL
SELECT name, DATE '2025-12-01', 'No Issues'
FROM (VALUES ('unexpected_indicators'), ('unexpected_measures'), ('missing_indicators'), ('missing_measures')) t(name)
WHERE name NOT IN (SELECT check_name FROM findings)
UNION ALL
SELECT * FROM logged_checks

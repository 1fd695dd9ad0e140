-- uses: measure_entries, indicator_entries
SELECT 'measure_twice' AS problem, NULL::VARCHAR AS ind_code, code AS item, count(*) AS entry_count
FROM measure_entries WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL
SELECT 'indicator_twice', indicator_id, NULL, count(*)
FROM indicator_entries WHERE indicator_id IS NOT NULL GROUP BY indicator_id HAVING count(*) > 1
UNION ALL
SELECT 'field_twice', ind_code, field_name, count(*)
FROM (SELECT DISTINCT * FROM field_map)
WHERE ind_code IS NOT NULL AND field_name IS NOT NULL GROUP BY ind_code, field_name HAVING count(*) > 1
UNION ALL
SELECT 'not_in_metadata', *, 0
FROM (SELECT ind_code, short_name FROM field_map EXCEPT SELECT indicator_id, code FROM metadata)
WHERE ind_code IS NOT NULL AND short_name IS NOT NULL
UNION ALL
SELECT 'not_in_map', *, 0
FROM (SELECT indicator_id, code FROM metadata EXCEPT SELECT ind_code, short_name FROM field_map)
WHERE indicator_id IS NOT NULL AND code IS NOT NULL

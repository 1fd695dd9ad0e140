-- uses: conformed, old_facts
SELECT quality_service, org_code AS practice_code, ach_date, ind_code, measure, value, 'new' AS layout FROM conformed
UNION ALL
SELECT *, 'old' FROM old_facts o
WHERE NOT EXISTS (SELECT 1 FROM conformed n WHERE n.org_code = o.org_code AND n.ach_date = o.ach_date)

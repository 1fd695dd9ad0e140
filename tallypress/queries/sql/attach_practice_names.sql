-- uses: old_facts, register_rows
SELECT coalesce(org_code, 'UNALLOCATED') AS practice_code, coalesce(name, 'UNALLOCATED') AS practice_name,
    coalesce(quality_service, 'UNALLOCATED') AS quality_service, f.ach_date,
    coalesce(ind_code, 'UNALLOCATED') AS ind_code, coalesce(measure, 'UNALLOCATED') AS measure, value
FROM old_facts f
LEFT JOIN (
    SELECT DISTINCT ach_date, code, name
    FROM register_rows JOIN (SELECT DISTINCT ach_date FROM old_facts) ON ach_date BETWEEN first_day AND last_day
) n ON f.org_code = n.code AND f.ach_date = n.ach_date

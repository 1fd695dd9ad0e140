-- uses: old_facts, pca_codes
SELECT coalesce(org_code, 'UNALLOCATED') AS org_code, ach_date, coalesce(ind_code, 'UNALLOCATED') AS ind_code,
    coalesce(measure, 'UNALLOCATED') AS measure, value,
    coalesce(measure, 'UNALLOCATED') IN (SELECT code FROM pca_codes) AS is_pca
FROM old_facts

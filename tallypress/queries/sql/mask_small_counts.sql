-- uses: pooled_masked
SELECT org_code, ach_date, ind_code, measure, shown AS value
FROM pooled_masked WHERE measure_type IS DISTINCT FROM 'Exclusion'

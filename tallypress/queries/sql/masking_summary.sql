-- uses: pooled_masked
SELECT ind_code, count(*) AS total_rows, count(*) FILTER (shown = '*') AS masked_rows,
    count(DISTINCT org_code) FILTER (shown = '*') AS masked_orgs,
    (((20000 * masked_rows + total_rows) // nullif(2 * total_rows, 0)) * 0.01)::DECIMAL(5, 2) AS masked_percent
FROM pooled_masked WHERE measure_type IS DISTINCT FROM 'Exclusion'
GROUP BY ROLLUP (ind_code)

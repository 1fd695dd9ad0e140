-- uses: new_rows
SELECT r.*, m.short_name AS measure, m.service_year
FROM new_rows r
LEFT JOIN field_map m
    ON r.ind_code IS NOT DISTINCT FROM m.ind_code AND r.field_name IS NOT DISTINCT FROM m.field_name

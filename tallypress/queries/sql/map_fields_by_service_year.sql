-- uses: new_rows
SELECT org_code, day AS ach_date, r.ind_code, short_name AS measure, value, last_submission, service_year,
    coalesce(service_year = own, false) AS own_year
FROM (
    SELECT *, row_number() OVER () AS row_id,
        printf('%04d-%02d', year(day - INTERVAL 3 MONTH), (year(day - INTERVAL 3 MONTH) + 1) % 100) AS own
    FROM new_rows
    WHERE day IS NOT NULL
) r
LEFT JOIN field_map m
    ON r.ind_code IS NOT DISTINCT FROM m.ind_code AND r.field_name IS NOT DISTINCT FROM m.field_name
QUALIFY row_number() OVER (PARTITION BY row_id
    ORDER BY own_year DESC, service_year DESC NULLS LAST, short_name NULLS LAST) = 1

-- uses: good_records, practices
SELECT 'folder' AS edition,
    first_value(ach_date) OVER (
        ORDER BY org_code NULLS LAST, ind_code NULLS LAST, measure NULLS LAST, ach_date DESC) AS run,
    * EXCLUDE (service_year)
FROM (
    SELECT DISTINCT quality_service, org_code, ach_date, r.ind_code, short_name AS measure, value, service_year
    FROM good_records r
    LEFT JOIN field_map m
        ON r.ind_code IS NOT DISTINCT FROM m.ind_code AND r.field_name IS NOT DISTINCT FROM m.field_name
    WHERE layout = 'new' AND last_submission = 'Y' AND org_code IN (SELECT code FROM practices)
    UNION ALL
    SELECT quality_service, org_code, ach_date, ind_code, field_name, value, NULL
    FROM good_records
    WHERE layout = 'old'
)

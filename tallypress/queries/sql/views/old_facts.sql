-- uses: old_rows
SELECT prmry_mdcl_care_srvc_shrt_name AS quality_service, org_code, day AS ach_date, ind_code,
    field_name AS measure, value
FROM old_rows
WHERE value IS NOT NULL AND day IS NOT NULL

SELECT row_number() OVER (ORDER BY org_code NULLS LAST, ind_code NULLS LAST, field_name NULLS LAST,
        ach_date NULLS LAST, value NULLS LAST) AS row_no,
    org_code, ind_code, field_name AS measure, ach_date AS ach_date_text, value
FROM legacy_submissions

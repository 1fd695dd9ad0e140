SELECT org_code, ach_date AS ach_date_text, ind_code, field_name AS measure, value
FROM legacy_submissions f
WHERE NOT EXISTS (
    SELECT 1 FROM removal_rules r
    WHERE (kind = 'indicator' AND r.ind_code = f.ind_code) OR (kind = 'measure' AND r.measure = f.field_name)
        OR (kind = 'pair' AND r.ind_code = f.ind_code AND r.measure = f.field_name)
)

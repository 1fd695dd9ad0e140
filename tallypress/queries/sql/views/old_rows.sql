SELECT *,
    CASE WHEN regexp_full_match(ach_date, '[0-9]{8}') AND ach_date NOT LIKE '0000%'
        THEN try_strptime(ach_date, '%Y%m%d')::DATE END AS day
FROM legacy_submissions

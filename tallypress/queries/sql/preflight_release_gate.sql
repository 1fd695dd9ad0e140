-- uses: new_rows, old_rows
SELECT feed, ach_date AS ach_date_text, count(*) AS row_count, count(*) - count(DISTINCT whole) AS repeated_rows,
    count(*) FILTER (org_code IS NULL OR ind_code IS NULL OR field_name IS NULL) AS null_code_rows,
    count(*) FILTER (value IS NULL) AS null_value_rows, count(*) FILTER (value < 0) AS negative_value_rows,
    count(day) > 0 AS date_is_real, date_is_real AND null_value_rows = 0 AS passes
FROM (
    SELECT 'new' AS feed, ach_date, day, org_code, ind_code, field_name, value, to_json(r)::VARCHAR AS whole
    FROM new_rows r
    UNION ALL
    SELECT 'old', ach_date, day, org_code, ind_code, field_name, value, to_json(r)::VARCHAR FROM old_rows r
)
GROUP BY feed, ach_date

-- uses: new_rows
SELECT org_code, day AS ach_date, ind_code, field_name, value, sent_at,
    min(sent_at) OVER (PARTITION BY org_code, day, ind_code, field_name) AS first_sent_at
FROM new_rows
WHERE org_code IS NOT NULL AND ind_code IS NOT NULL AND field_name IS NOT NULL AND value IS NOT NULL
    AND day IS NOT NULL AND sent_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY org_code, day, ind_code, field_name ORDER BY sent_at DESC, value DESC) = 1

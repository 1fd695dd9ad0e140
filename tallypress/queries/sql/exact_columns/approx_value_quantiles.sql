-- uses: new_rows
SELECT day AS ach_date, ind_code, field_name, count(*) AS row_count, min(value) AS lowest_value,
    max(value) AS highest_value
FROM new_rows
WHERE ind_code IS NOT NULL AND field_name IS NOT NULL AND value IS NOT NULL AND last_submission = 'Y' AND day IS NOT NULL
GROUP BY ALL

-- uses: new_rows
SELECT DISTINCT ind_code, day AS ach_date
FROM new_rows WHERE org_code IS NOT NULL AND ind_code IS NOT NULL AND last_submission = 'Y' AND day IS NOT NULL

-- uses: mapped_rows, practices
SELECT DISTINCT quality_service, org_code, day AS ach_date, ind_code, measure, value, service_year
FROM mapped_rows
WHERE value IS NOT NULL AND day IS NOT NULL AND last_submission = 'Y'
    AND org_code IN (SELECT code FROM practices)

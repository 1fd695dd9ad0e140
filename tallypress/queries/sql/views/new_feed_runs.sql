-- uses: conformed
SELECT 'new' AS edition, ach_date AS run, * EXCLUDE (service_year) FROM conformed

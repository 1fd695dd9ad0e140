-- uses: new_feed_runs
SELECT * FROM new_feed_runs
UNION ALL
SELECT 'first', day, * EXCLUDE (service_year)
FROM (
    SELECT DISTINCT quality_service, org_code, day, ind_code, measure, value, service_year
    FROM mapped_rows
    WHERE value IS NOT NULL AND day IS NOT NULL AND last_submission = 'Y'
        AND org_code IN (SELECT code FROM practices) AND sent_at < TIMESTAMP '2025-10-10 00:00:00'
)

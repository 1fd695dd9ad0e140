-- uses: new_rows
SELECT org_code, submit_user_id, day AS ach_date, sent_at, count(*) FILTER (last_submission = 'N') > 0 AS superseded
FROM new_rows
WHERE org_code IS NOT NULL AND submit_user_id IS NOT NULL AND sent_at IS NOT NULL AND day >= DATE '2025-07-01'
GROUP BY ALL

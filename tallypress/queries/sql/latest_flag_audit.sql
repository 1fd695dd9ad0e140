-- uses: new_rows
SELECT org_code, ach_date, submit_user_id,
    CASE WHEN flagged_count = 0 THEN 'none_flagged' WHEN flagged_count > 1 THEN 'several_flagged'
        ELSE 'older_flagged' END AS problem,
    version_count, flagged_count, latest_sent_at, flagged_sent_at
FROM (
    SELECT org_code, day AS ach_date, submit_user_id, count(DISTINCT sent_at) AS version_count,
        count(DISTINCT sent_at) FILTER (last_submission = 'Y') AS flagged_count, max(sent_at) AS latest_sent_at,
        max(sent_at) FILTER (last_submission = 'Y') AS flagged_sent_at
    FROM new_rows
    WHERE org_code IS NOT NULL AND submit_user_id IS NOT NULL AND day IS NOT NULL AND sent_at IS NOT NULL
    GROUP BY ALL
)
WHERE flagged_count <> 1 OR flagged_sent_at <> latest_sent_at

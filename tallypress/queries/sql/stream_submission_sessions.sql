-- uses: new_rows
WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY submit_user_id ORDER BY sent_at) + INTERVAL 30 MINUTE AS starts
    FROM new_rows WHERE submit_user_id IS NOT NULL AND sent_at IS NOT NULL
)
SELECT submit_user_id, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS row_count,
    count(*) FILTER (last_submission = 'N') AS superseded_rows
FROM (SELECT *, sum(coalesce(starts, false)::INT)
    OVER (PARTITION BY submit_user_id ORDER BY sent_at) AS session FROM marked)
GROUP BY submit_user_id, session

-- uses: new_rows
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, quality_service, count(*) AS row_count,
    count(*) FILTER (last_submission = 'Y') AS current_rows,
    count(*) FILTER (value IS NULL OR day IS NULL) AS unusable_rows
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM new_rows WHERE sent_at IS NOT NULL
)
GROUP BY ALL

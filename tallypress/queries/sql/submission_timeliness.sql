-- uses: new_rows
WITH delays AS (
    SELECT day, min(sent_at)::DATE - day AS first_delay, max(sent_at)::DATE - day AS last_delay
    FROM new_rows WHERE org_code IS NOT NULL AND day IS NOT NULL AND sent_at IS NOT NULL GROUP BY org_code, day
)
SELECT day AS ach_date, delay::INT AS delay_days, count(*) FILTER (first_delay <= delay) AS returns_started,
    count(*) FILTER (last_delay <= delay) AS returns_settled, returns_settled / count(*) AS settled_share
FROM (SELECT DISTINCT day, unnest([first_delay, last_delay]) AS delay FROM delays) JOIN delays USING (day)
GROUP BY day, delay

-- uses: new_rows
SELECT *, lag(sent_at) OVER series AS previous_sent_at, lag(value) OVER series AS previous_value
FROM (
    SELECT org_code, submit_user_id, day AS ach_date, ind_code, field_name, sent_at, max(value) AS value
    FROM new_rows
    WHERE org_code IS NOT NULL AND submit_user_id IS NOT NULL AND ind_code IS NOT NULL AND field_name IS NOT NULL
        AND value IS NOT NULL AND day IS NOT NULL AND sent_at IS NOT NULL
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY org_code, submit_user_id, ach_date, ind_code, field_name ORDER BY sent_at)
QUALIFY value <> previous_value

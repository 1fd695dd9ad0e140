-- uses: judged_facts
WITH totals AS (
    SELECT org_code, ach_date, ind_code, measure, masked, sum(value)::BIGINT AS total FROM judged_facts GROUP BY ALL
)
SELECT org_code, ach_date, ind_code, measure, total AS hidden_value, value_before, value_after,
    coalesce(total IN (value_before, value_after), false) AS guess_is_right
FROM (
    SELECT *,
        CASE WHEN date_diff('month', lag(ach_date) OVER w, ach_date) = 1 AND NOT lag(masked) OVER w
            THEN lag(total) OVER w END AS value_before,
        CASE WHEN date_diff('month', ach_date, lead(ach_date) OVER w) = 1 AND NOT lead(masked) OVER w
            THEN lead(total) OVER w END AS value_after
    FROM totals
    WINDOW w AS (PARTITION BY org_code, ind_code, measure ORDER BY ach_date)
)
WHERE masked AND (value_before IS NOT NULL OR value_after IS NOT NULL)

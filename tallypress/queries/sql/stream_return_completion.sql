-- uses: mapped_rows
SELECT org_code, day AS ach_date, min(first_sent) AS first_sent_at, (count(*) FILTER (required))::INT AS items_received,
    CASE WHEN items_received = 4 THEN max(first_sent) FILTER (required) END AS completed_at
FROM (
    SELECT org_code, day, ind_code, measure, min(sent_at) AS first_sent,
        ind_code IN ('BRW11', 'SLR42') AND measure IN ('Numerator', 'Denominator') AS required
    FROM mapped_rows WHERE org_code IS NOT NULL AND value IS NOT NULL AND day IS NOT NULL AND sent_at IS NOT NULL
    GROUP BY ALL
)
GROUP BY org_code, day

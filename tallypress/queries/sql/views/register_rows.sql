-- A row is valid from first_day to last_day; first_day is null if it is never valid.
SELECT *,
    CASE WHEN open_date IS NOT NULL AND record_start_date IS NOT NULL
        THEN greatest(open_date, record_start_date) END AS first_day,
    least(coalesce(close_date, DATE '20000-01-01'), coalesce(record_end_date, DATE '20000-01-01')) AS last_day
FROM org_register

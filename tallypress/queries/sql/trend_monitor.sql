-- uses: conformed
WITH sums AS (
    SELECT org_code, ach_date, ind_code, measure, sum(DISTINCT value) AS total
    FROM conformed WHERE ind_code IS NOT NULL AND measure IS NOT NULL AND ach_date = last_day(ach_date) GROUP BY ALL
), earlier AS (
    SELECT org_code, last_day(ach_date + 1) AS ach_date, ind_code, measure, total AS total_then FROM sums
)
SELECT ach_date, ind_code, measure, sum(total)::BIGINT AS total, count(*) AS org_count,
    max(national_then)::BIGINT AS previous_total, count(total_then) AS common_orgs,
    CASE WHEN sum(total_then) > 0
        THEN (sum(total) FILTER (total_then IS NOT NULL) - sum(total_then)) / sum(total_then)
    END AS like_for_like_change
FROM sums
LEFT JOIN earlier USING (org_code, ach_date, ind_code, measure)
LEFT JOIN (SELECT ach_date, ind_code, measure, sum(total_then) AS national_then FROM earlier GROUP BY ALL)
    USING (ach_date, ind_code, measure)
GROUP BY ALL

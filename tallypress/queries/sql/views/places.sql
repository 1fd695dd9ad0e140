-- uses: old_rows
SELECT practice_code AS org_code, day AS ach_date, network_code, district_code, region_code
FROM network_members
JOIN (SELECT DISTINCT day FROM old_rows) ON day BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY practice_code, day
    ORDER BY start_date DESC, network_code, district_code NULLS LAST, region_code NULLS LAST) = 1

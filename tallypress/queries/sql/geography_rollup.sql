-- uses: cells, places
SELECT ach_date, ind_code,
    CASE grouping(region_code, district_code, network_code)
        WHEN 0 THEN 'network' WHEN 1 THEN 'district' WHEN 3 THEN 'region' ELSE 'nation' END AS geo_level,
    region_code, district_code, network_code, count(*) AS org_count, sum(part)::BIGINT AS numerator,
    sum(whole)::BIGINT AS denominator, CASE WHEN sum(whole) > 0 THEN sum(part) / sum(whole) END AS rate
FROM (
    SELECT ach_date, ind_code, numerator AS part, denominator AS whole,
        coalesce(region_code, 'UNALLOCATED') AS region_code, coalesce(district_code, 'UNALLOCATED') AS district_code,
        coalesce(network_code, 'UNALLOCATED') AS network_code
    FROM cells LEFT JOIN places USING (org_code, ach_date)
    WHERE numerator IS NOT NULL AND denominator IS NOT NULL
)
GROUP BY ach_date, ind_code, ROLLUP (region_code, district_code, network_code)

-- uses: judged_facts, places
SELECT ach_date, network_code, ind_code, measure, min(f.org_code) FILTER (masked) AS org_code,
    sum(value) FILTER (masked)::BIGINT AS recovered_value, count(DISTINCT f.org_code) AS org_count
FROM judged_facts f JOIN places USING (org_code, ach_date)
GROUP BY ach_date, network_code, ind_code, measure
HAVING count(DISTINCT f.org_code) FILTER (masked) = 1

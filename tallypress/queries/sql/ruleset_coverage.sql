-- uses: coded_facts, indicator_entries
SELECT ach_date, ruleset, count(DISTINCT row_id) AS fact_rows, count(*) AS paired_rows,
    count(DISTINCT ind_code) AS indicator_count, count(DISTINCT org_code) AS org_count
FROM (SELECT *, row_number() OVER () AS row_id FROM coded_facts) LEFT JOIN indicator_entries ON ind_code = indicator_id
GROUP BY ALL

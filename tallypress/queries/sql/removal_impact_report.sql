SELECT kind, ind_code, measure, count(row_id) AS rows_hit, count(row_id) FILTER (rules = 1) AS rows_hit_alone,
    count(DISTINCT org_code) AS orgs_hit
FROM (
    SELECT r.*, row_id, org_code, count(*) OVER (PARTITION BY row_id) AS rules
    FROM (SELECT DISTINCT * FROM removal_rules) r
    LEFT JOIN (SELECT *, row_number() OVER () AS row_id FROM legacy_submissions) f
        ON (kind = 'indicator' AND r.ind_code = f.ind_code) OR (kind = 'measure' AND r.measure = f.field_name)
            OR (kind = 'pair' AND r.ind_code = f.ind_code AND r.measure = f.field_name)
)
GROUP BY ALL

-- uses: new_rows, metadata
SELECT ind_code, field_name, problem, count(*) AS row_count, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (
    SELECT *,
        CASE WHEN NOT EXISTS (FROM metadata WHERE indicator_id = ind_code) THEN 'unexpected_indicator'
            WHEN NOT EXISTS (FROM field_map m WHERE r.ind_code IS NOT DISTINCT FROM m.ind_code
                AND r.field_name IS NOT DISTINCT FROM m.field_name AND short_name IS NOT NULL) THEN 'unmapped_field'
        END AS problem
    FROM new_rows r
)
WHERE problem IS NOT NULL GROUP BY ALL

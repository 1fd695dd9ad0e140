WITH RECURSIVE successors AS (
    SELECT old_code, new_code FROM code_history WHERE old_code <> new_code
    QUALIFY row_number() OVER (PARTITION BY old_code ORDER BY effective_date DESC, new_code) = 1
), resolved AS (
    SELECT old_code, new_code AS final_code, 1 AS hops
    FROM successors WHERE new_code NOT IN (SELECT old_code FROM successors)
    UNION ALL
    SELECT s.old_code, r.final_code, r.hops + 1 FROM successors s JOIN resolved r ON s.new_code = r.old_code
)
SELECT old_code, final_code, hops, final_code IS NULL AS in_ring FROM successors LEFT JOIN resolved USING (old_code)

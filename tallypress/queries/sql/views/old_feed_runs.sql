-- uses: old_facts
SELECT 'old' AS edition, ach_date AS run, * FROM old_facts

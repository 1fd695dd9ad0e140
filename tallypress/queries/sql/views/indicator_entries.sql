-- uses: metadata
SELECT DISTINCT indicator_id, indicator_description, ruleset FROM metadata

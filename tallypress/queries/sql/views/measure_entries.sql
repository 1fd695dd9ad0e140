-- uses: metadata
SELECT DISTINCT short_code, measure_description, measure_type, code FROM metadata

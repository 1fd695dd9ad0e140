SELECT nullif(indicator_id, 'n/a') AS indicator_id,
    nullif(indicator_description, 'n/a') AS indicator_description,
    nullif(ruleset, 'n/a') AS ruleset,
    nullif(short_code, 'n/a') AS short_code,
    nullif(measure_description, 'n/a') AS measure_description,
    nullif(measure_type, 'n/a') AS measure_type,
    CASE WHEN measure_type IN ('Numerator', 'Denominator') THEN measure_type
        ELSE nullif(short_code, 'n/a') END AS code
FROM indicator_metadata

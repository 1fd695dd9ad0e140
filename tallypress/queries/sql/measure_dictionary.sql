-- uses: measure_entries
SELECT code AS measure_id,
    CASE WHEN measure_description IN ('Numerator', 'Denominator') THEN measure_description || ' count for indicator'
        ELSE measure_description END AS measure_description,
    measure_type
FROM measure_entries

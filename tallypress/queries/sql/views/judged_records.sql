-- uses: file_headers
SELECT *,
    CASE WHEN layout = 'unknown' THEN 'unknown_layout'
        WHEN len(fields) <> len(header) THEN 'field_count'
        WHEN NOT regexp_full_match(date_text, '[0-9]{8}') OR date_text LIKE '0000%'
            OR try_strptime(date_text, '%Y%m%d') IS NULL THEN 'bad_date'
        WHEN value_text = '' THEN 'no_value'
        WHEN NOT regexp_full_match(value_text, '-?[0-9]+') OR TRY_CAST(value_text AS BIGINT) IS NULL
            THEN 'bad_value' END AS reason
FROM (
    SELECT *, fields[list_position(header, 'ACH_DATE')] AS date_text,
        fields[list_position(header, 'VALUE')] AS value_text
    FROM file_records JOIN file_headers USING (file_name)
    WHERE record_no > 0
)

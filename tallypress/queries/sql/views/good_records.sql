-- uses: judged_records
SELECT file_name, layout,
    nullif(fields[if(layout = 'old', 1, list_position(header, 'QUALITY_SERVICE'))], '') AS quality_service,
    nullif(fields[list_position(header, 'NAME')], '') AS name,
    nullif(fields[list_position(header, 'ORG_CODE')], '') AS org_code,
    try_strptime(date_text, '%Y%m%d')::DATE AS ach_date,
    nullif(fields[list_position(header, 'IND_CODE')], '') AS ind_code,
    nullif(fields[list_position(header, 'FIELD_NAME')], '') AS field_name,
    TRY_CAST(value_text AS BIGINT) AS value,
    nullif(fields[list_position(header, 'DEFAULT_VALUES_USED')], '') AS default_values_used,
    nullif(fields[list_position(header, 'SUBMIT_USER_ID')], '') AS submit_user_id,
    nullif(fields[list_position(header, 'SUBMIT_DATE')], '') AS submit_date,
    nullif(fields[list_position(header, 'SUBMIT_TIME')], '') AS submit_time,
    nullif(fields[list_position(header, 'LAST_SUBMISSION')], '') AS last_submission,
    CASE WHEN layout = 'old' THEN nullif(fields[7], '') END AS approved_status
FROM judged_records
WHERE reason IS NULL

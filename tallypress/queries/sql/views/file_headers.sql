-- uses: file_records
SELECT *,
    CASE WHEN header IS NULL THEN 'empty'
        WHEN header = ['PRMRY_MDCL_CARE_SRVC_SHRT_NAME', 'ORG_CODE', 'ACH_DATE', 'IND_CODE', 'FIELD_NAME', 'VALUE',
            'APPROVED_STATUS'] THEN 'old'
        WHEN list_has_all(header, new_header)
            AND len(list_filter(header, lambda h: list_contains(new_header, h))) = 12 THEN 'new'
        ELSE 'unknown' END AS layout
FROM (
    SELECT f.file_name, r.fields AS header,
        ['QUALITY_SERVICE', 'NAME', 'ORG_CODE', 'ACH_DATE', 'IND_CODE', 'FIELD_NAME', 'VALUE',
            'DEFAULT_VALUES_USED', 'SUBMIT_USER_ID', 'SUBMIT_DATE', 'SUBMIT_TIME', 'LAST_SUBMISSION'] AS new_header
    FROM drop_files f LEFT JOIN file_records r ON f.file_name = r.file_name AND r.record_no = 0
)

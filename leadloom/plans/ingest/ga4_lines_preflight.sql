-- The first fault of each GA4 line that has one.
SELECT line_id, folder_account, load_date,
       CASE WHEN regexp_full_match(line, '[\t-\r\x1c-\x1f\x{85}\p{Z}]*') THEN 'blank_line'
            WHEN NOT json_valid(line) THEN 'malformed_json'
            WHEN json_type(line) <> 'OBJECT' THEN 'not_an_object'
            WHEN NOT json_exists(line, '$.property_id') THEN 'missing_property_id'
            WHEN NOT json_exists(line, '$.property_name') THEN 'missing_property_name' END AS reason
FROM ga4_lines
WHERE reason IS NOT NULL

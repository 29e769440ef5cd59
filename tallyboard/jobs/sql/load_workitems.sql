WITH fields AS (
    SELECT list({'column_name': column_name, 'column_type': column_type}) AS declared FROM (DESCRIBE workitem)
),
cells AS (
    SELECT entry_id, unnest(field_values) AS raw_value, unnest(declared, recursive := true)
    FROM workitem_intake, fields
    WHERE len(field_values) = 31
),
faults AS (
    SELECT entry_id, column_name, 'bad_type' AS reason, raw_value
    FROM cells
    WHERE raw_value IS NOT NULL AND CASE column_type
        WHEN 'VARCHAR' THEN true
        WHEN 'BOOLEAN' THEN raw_value IN ('true', 'false')
        WHEN 'INTEGER' THEN regexp_full_match(raw_value, '-?[0-9]+') AND try_cast(raw_value AS INTEGER) IS NOT NULL
        WHEN 'DOUBLE' THEN regexp_full_match(raw_value, '-?[0-9]+(\.[0-9]+)?')
        WHEN 'TIMESTAMP' THEN len(raw_value) = 19 AND try_cast(raw_value AS TIMESTAMP)::VARCHAR = raw_value
        ELSE CASE WHEN json_valid(raw_value) THEN
            json_type(raw_value) = 'OBJECT'
            AND list_unique(json_keys(raw_value)) = len(json_keys(raw_value))
            AND list_has_all(['VARCHAR', 'NULL'], json_type(raw_value, '$.*'))
        END
    END IS NOT TRUE
    UNION ALL
    SELECT entry_id, column_name, 'missing', NULL
    FROM cells
    WHERE raw_value IS NULL
      AND column_name IN ('id', 'projectid', 'tenantid', 'workitemid', 'createdby', 'overdue')
    UNION ALL
    SELECT entry_id, NULL, 'value_count', NULL FROM workitem_intake WHERE len(field_values) IS DISTINCT FROM 31
),
loaded AS (
    SELECT * FROM workitem
    UNION ALL
    SELECT v[1], v[2], v[3], v[4], v[5], v[6], v[7]::DOUBLE, v[8]::INTEGER, v[9], v[10],
           v[11]::TIMESTAMP, v[12]::TIMESTAMP, v[13], v[14]::TIMESTAMP, v[15], v[16]::TIMESTAMP,
           v[17], v[18], v[19]::DOUBLE, v[20], v[21], v[22], v[23], v[24]::INTEGER, v[25]::BOOLEAN,
           v[26]::DOUBLE, v[27]::DOUBLE, v[28]::INTEGER, v[29]::INTEGER, v[30],
           v[31]::JSON::MAP(VARCHAR, VARCHAR)
    FROM (SELECT field_values AS v FROM workitem_intake ANTI JOIN faults USING (entry_id))
)
SELECT * REPLACE (to_json(map_from_entries(list_sort(map_entries(customfields))))::VARCHAR AS customfields)
FROM loaded

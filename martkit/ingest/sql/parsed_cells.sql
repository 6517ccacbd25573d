-- Every declared column of every record, as text and, where readable, as a number.
-- uses: parsed_records, declared_columns
SELECT
    * EXCLUDE (fields),
    len(fields) AS field_count,
    nullif(fields[position], '') AS text,
    CASE
        WHEN data_type = 'bigint' AND regexp_full_match(text, '[+-]?\d+')
            THEN try_cast(text AS BIGINT)
        WHEN data_type = 'double'
            AND regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(text AS DOUBLE)
    END AS number
FROM parsed_records JOIN declared_columns USING (table_name)

-- uses: parsed_files
WITH cells AS (
    SELECT load_date, table_name, column_name, nullif(unnest(
        [''] || [r[list_position(records[1], column_name)] FOR r IN records[2:]]
    ), '') AS v
    FROM (SELECT *, unnest(list_distinct(records[1])) AS column_name FROM parsed_files)
    WHERE NOT broken
)
SELECT
    load_date,
    table_name,
    column_name,
    CASE count(v)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(regexp_extract(v, '^[+-]?\d+$') AS BIGINT)) THEN 'bigint'
        WHEN count_if(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(v) AS non_null_count
FROM cells
GROUP BY ALL

-- uses: failing_values
SELECT
    table_name,
    column_name,
    test,
    coalesce(if(test = 'not_null', null_rows, offenders), 0) AS failures,
    failures = 0 AS passed
FROM source_rules
JOIN (
    SELECT table_name, column_name, count(whole_row) - count(whole_row ->> column_name) AS null_rows
    FROM source_cells
    GROUP BY ALL
) USING (table_name, column_name)
LEFT JOIN (
    SELECT table_name, column_name, test, count() AS offenders FROM failing_values GROUP BY ALL
) USING (table_name, column_name, test)

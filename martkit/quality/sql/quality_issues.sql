-- uses: table_shapes, profile_columns
SELECT table_name, 'null_values' AS issue, column_name, null_pct AS pct
FROM profile_columns
WHERE null_pct > 10
UNION ALL
SELECT table_name, 'duplicates', NULL, duplicate_pct FROM table_shapes WHERE duplicate_pct > 5

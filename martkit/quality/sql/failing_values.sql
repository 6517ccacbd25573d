-- uses: source_rules, source_cells
SELECT table_name, column_name, test, value, count() AS row_count
FROM source_rules JOIN source_cells USING (table_name, column_name)
WHERE value IS NOT NULL AND (test = 'unique' OR NOT list_contains(accepted, value))
GROUP BY ALL
HAVING test <> 'unique' OR count() > 1

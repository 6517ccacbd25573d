-- uses: profile_columns
WITH held AS (
    SELECT DISTINCT table_name, column_name, value, distinct_count, non_null_count
    FROM source_cells JOIN profile_columns USING (table_name, column_name, data_type)
    WHERE data_type = 'string'
),
proposals AS (
    SELECT
        c.table_name AS child_table,
        c.column_name AS child_column,
        p.table_name AS parent_table,
        p.column_name AS parent_column,
        count() AS shared_values,
        count() / min(c.distinct_count) AS containment,
        min(p.distinct_count / p.non_null_count) AS parent_uniqueness
    FROM held c JOIN held p ON c.value = p.value AND c.table_name <> p.table_name
    GROUP BY ALL
    HAVING containment >= 0.8 AND parent_uniqueness >= 0.8
)
FROM proposals a
WHERE NOT EXISTS (
    FROM proposals b
    WHERE (-b.containment * b.parent_uniqueness, b.parent_table, b.parent_column)
            < (-a.containment * a.parent_uniqueness, a.parent_table, a.parent_column)
        AND ((b.child_table, b.child_column) = (a.child_table, a.child_column)
            OR (b.child_table, b.child_column, b.parent_table, b.parent_column)
                = (a.parent_table, a.parent_column, a.child_table, a.child_column))
)

-- uses: source_cells
SELECT
    table_name,
    column_name,
    count(number) AS value_count,
    q1,
    q3,
    count() FILTER (number < q1 - 1.5 * (q3 - q1)) AS low_outliers,
    count() FILTER (number > q3 + 1.5 * (q3 - q1)) AS high_outliers
FROM source_cells
JOIN (
    SELECT
        table_name, column_name,
        quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.75) AS q3
    FROM source_cells
    WHERE data_type <> 'string'
    GROUP BY ALL
) USING (table_name, column_name)
GROUP BY ALL

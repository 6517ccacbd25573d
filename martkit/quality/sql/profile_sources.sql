-- uses: table_shapes, profile_columns
SELECT
    *,
    CASE
        WHEN quality_score >= 90 THEN 'green' WHEN quality_score >= 70 THEN 'yellow' ELSE 'red'
    END AS band,
    avg(quality_score) OVER () AS avg_quality_score
FROM (
    SELECT
        s.*,
        null_sum / column_count AS avg_null_pct,
        if(
            row_count = 0,
            NULL,
            greatest(0, 100 - 0.5 * null_sum - 2 * duplicate_pct::DECIMAL(9, 2))
        )::DOUBLE AS quality_score
    FROM table_shapes s
    JOIN (
        SELECT table_name, sum(null_pct::DECIMAL(9, 2)) AS null_sum
        FROM profile_columns
        GROUP BY ALL
    ) USING (table_name)
)

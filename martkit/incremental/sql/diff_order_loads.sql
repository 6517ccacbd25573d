-- uses: parsed_records
WITH loads AS (
    SELECT
        load_day,
        fields[1] AS order_id,
        list_sort(list(DISTINCT list_resize(fields, 8, ''))) AS versions
    FROM parsed_records
    WHERE table_name = 'raw_orders' AND load_day IS NOT NULL AND fields[1] <> ''
    GROUP BY ALL
),
steps AS (
    SELECT load_day AS load_date, lag(load_day) OVER (ORDER BY load_day) AS previous_load_date
    FROM (SELECT DISTINCT load_day FROM loads)
    QUALIFY previous_load_date IS NOT NULL
)
SELECT steps.*, known.order_id, CASE
    WHEN earlier.versions IS NULL THEN 'added'
    WHEN later.versions IS NULL THEN 'removed'
    ELSE 'changed'
END AS change
FROM steps
CROSS JOIN (SELECT DISTINCT order_id FROM loads) known
LEFT JOIN loads earlier
    ON earlier.load_day = previous_load_date AND earlier.order_id = known.order_id
LEFT JOIN loads later ON later.load_day = load_date AND later.order_id = known.order_id
WHERE earlier.versions IS DISTINCT FROM later.versions

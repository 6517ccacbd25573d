-- uses: source_rules
SELECT
    load_date,
    column_name,
    test,
    count() AS row_count,
    count() FILTER (
        if(test = 'not_null', value IS NULL, NOT list_contains(accepted, value))
    ) AS failing_rows,
    failing_rows = 0 AS passed
FROM (
    SELECT load_date, r.*, to_json(c) ->> column_name AS value
    FROM order_changes c JOIN source_rules r ON table_name = 'raw_orders' AND test <> 'unique'
)
GROUP BY load_date, column_name, test

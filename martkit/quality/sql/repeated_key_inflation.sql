-- uses: failing_values, stg_order_items
WITH reach(column_name, value, cost) AS (
    SELECT 'order_id', order_id, total_item_cost FROM stg_order_items
    UNION ALL SELECT 'product_id', product_id, total_item_cost FROM stg_order_items
    UNION ALL SELECT 'seller_id', seller_id, total_item_cost FROM stg_order_items
    UNION ALL SELECT 'customer_id', customer_id, total_item_cost
    FROM stg_order_items
    JOIN (SELECT DISTINCT order_id, customer_id FROM raw_orders) USING (order_id)
)
SELECT
    column_name,
    value,
    row_count AS copies,
    (row_count - 1) * count(reach.value) AS extra_items,
    (row_count - 1) * coalesce(sum(cost::DECIMAL(18, 2))::DOUBLE, 0) AS extra_amount
FROM failing_values LEFT JOIN reach USING (column_name, value)
WHERE test = 'unique' AND table_name <> 'raw_category_names'
GROUP BY column_name, value, row_count

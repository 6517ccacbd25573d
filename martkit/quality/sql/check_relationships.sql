-- uses: source_cells
SELECT child_table, l.column_name, parent_table, c.value AS orphan_value, count() AS row_count
FROM (VALUES
    ('raw_orders', 'customer_id', 'raw_customers'),
    ('raw_order_items', 'order_id', 'raw_orders'),
    ('raw_order_items', 'product_id', 'raw_products'),
    ('raw_order_items', 'seller_id', 'raw_sellers'),
    ('raw_payments', 'order_id', 'raw_orders'),
    ('raw_reviews', 'order_id', 'raw_orders'),
    ('raw_products', 'product_category_name', 'raw_category_names')
) l(child_table, column_name, parent_table)
JOIN source_cells c ON c.table_name = child_table AND c.column_name = l.column_name
ANTI JOIN source_cells p
    ON p.table_name = parent_table AND p.column_name = l.column_name AND p.value = c.value
WHERE c.value IS NOT NULL
GROUP BY ALL

-- uses: build_warehouse
SELECT
    pairs.*,
    coalesce(if(measure = 'amount', s.amount, s.row_count), 0) AS source_value,
    coalesce(if(measure = 'amount', t.amount, t.row_count), 0) AS target_value,
    round(target_value - source_value, 2) AS difference,
    difference = 0 AS passed
FROM (VALUES
    ('row_count', 'stg_orders', 'int_orders_enhanced'),
    ('row_count', 'stg_order_items', 'int_order_items_enriched'),
    ('row_count', 'int_orders_enhanced', 'fct_orders'),
    ('row_count', 'stg_customers', 'dim_customers'),
    ('row_count', 'stg_products', 'dim_products'),
    ('row_count', 'stg_sellers', 'dim_sellers'),
    ('amount', 'stg_payments', 'int_orders_enhanced'),
    ('amount', 'stg_order_items', 'int_order_items_enriched'),
    ('amount', 'int_order_items_enriched', 'fct_orders'),
    ('amount', 'int_order_items_enriched', 'dim_customers'),
    ('amount', 'int_order_items_enriched', 'dim_products'),
    ('amount', 'int_order_items_enriched', 'dim_sellers')
) pairs(measure, source, target)
JOIN build_warehouse s ON s.table_name = source
JOIN build_warehouse t ON t.table_name = target

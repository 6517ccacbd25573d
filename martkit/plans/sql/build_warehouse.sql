-- uses: fct_orders, dim_customers, dim_products, dim_sellers
WITH entries(table_name, key, amount) AS (
    SELECT 'stg_orders', order_id, NULL FROM stg_orders
    UNION ALL SELECT 'stg_order_items', order_id, total_item_cost FROM stg_order_items
    UNION ALL SELECT 'stg_customers', customer_id, NULL FROM stg_customers
    UNION ALL SELECT 'stg_sellers', seller_id, NULL FROM stg_sellers
    UNION ALL SELECT 'stg_products', product_id, NULL FROM stg_products
    UNION ALL SELECT 'stg_payments', order_id, payment_value FROM stg_payments
    UNION ALL SELECT 'stg_reviews', order_id, NULL FROM stg_reviews
    UNION ALL SELECT 'int_orders_enhanced', order_id, total_payment FROM int_orders_enhanced
    UNION ALL SELECT 'int_order_items_enriched', order_id, total_item_cost
        FROM int_order_items_enriched
    UNION ALL SELECT 'fct_orders', order_id, total_order_value FROM fct_orders
    UNION ALL SELECT 'dim_customers', customer_id, total_lifetime_value FROM dim_customers
    UNION ALL SELECT 'dim_products', product_id, total_cost_value FROM dim_products
    UNION ALL SELECT 'dim_sellers', seller_id, total_gross_cost FROM dim_sellers
)
SELECT
    if(table_name[:3] IN ('stg', 'int'), 'silver', 'gold') AS layer,
    table_name,
    count(key) AS row_count,
    count(DISTINCT key) AS key_count,
    sum(amount::DECIMAL(18, 2))::DOUBLE AS amount
FROM unnest([
    'stg_orders', 'stg_order_items', 'stg_customers', 'stg_sellers', 'stg_products',
    'stg_payments', 'stg_reviews', 'int_orders_enhanced', 'int_order_items_enriched',
    'fct_orders', 'dim_customers', 'dim_products', 'dim_sellers'
]) models(table_name)
LEFT JOIN entries USING (table_name)
GROUP BY table_name

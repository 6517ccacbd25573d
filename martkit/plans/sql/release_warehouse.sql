-- uses: stg_orders, stg_order_items, stg_customers, stg_sellers, stg_products, stg_payments
-- uses: stg_reviews, fct_orders, dim_customers, dim_products, dim_sellers
WITH keyed(table_name, key, order_id, customer_id, product_id, seller_id) AS (
    SELECT 'stg_orders', [order_id], order_id, customer_id, NULL, NULL FROM stg_orders
    UNION ALL SELECT 'int_orders_enhanced', [order_id], order_id, customer_id, NULL, NULL
        FROM int_orders_enhanced
    UNION ALL SELECT 'fct_orders', [order_id], order_id, customer_id, NULL, NULL FROM fct_orders
    UNION ALL SELECT 'stg_order_items', [order_id, order_item_id::TEXT],
        order_id, NULL, product_id, seller_id FROM stg_order_items
    UNION ALL SELECT 'int_order_items_enriched', [order_id, order_item_id::TEXT],
        order_id, NULL, product_id, seller_id FROM int_order_items_enriched
    UNION ALL SELECT 'stg_payments', [order_id, payment_sequential::TEXT],
        order_id, NULL, NULL, NULL FROM stg_payments
    UNION ALL SELECT 'stg_reviews', [review_id, order_id], order_id, NULL, NULL, NULL
        FROM stg_reviews
    UNION ALL SELECT 'stg_customers', [customer_id], NULL, customer_id, NULL, NULL
        FROM stg_customers
    UNION ALL SELECT 'dim_customers', [customer_id], NULL, customer_id, NULL, NULL
        FROM dim_customers
    UNION ALL SELECT 'stg_products', [product_id], NULL, NULL, product_id, NULL FROM stg_products
    UNION ALL SELECT 'dim_products', [product_id], NULL, NULL, product_id, NULL FROM dim_products
    UNION ALL SELECT 'stg_sellers', [seller_id], NULL, NULL, NULL, seller_id FROM stg_sellers
    UNION ALL SELECT 'dim_sellers', [seller_id], NULL, NULL, NULL, seller_id FROM dim_sellers
),
judged AS (
    SELECT
        table_name,
        list_count(key) < len(key) AS null_key,
        NOT null_key AND count() OVER (PARTITION BY table_name, key) > 1 AS repeated,
        order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM stg_orders)
        OR customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM stg_customers)
        OR product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM stg_products)
        OR seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM stg_sellers) AS orphan
    FROM keyed
),
counted AS (
    SELECT
        table_name,
        count(orphan) AS row_count,
        count() FILTER (null_key) AS null_key_rows,
        count() FILTER (repeated) AS repeated_key_rows,
        count() FILTER (orphan) AS orphan_rows,
        count() FILTER (null_key OR repeated OR orphan) AS failing_rows,
        failing_rows = 0 OR 20 * failing_rows < row_count AS passed
    FROM unnest([
        'stg_orders', 'stg_order_items', 'stg_customers', 'stg_sellers', 'stg_products',
        'stg_payments', 'stg_reviews', 'int_orders_enhanced', 'int_order_items_enriched',
        'fct_orders', 'dim_customers', 'dim_products', 'dim_sellers'
    ]) AS models(table_name)
    LEFT JOIN judged USING (table_name)
    GROUP BY table_name
)
SELECT *, bool_and(passed OR table_name NOT LIKE 'stg%') OVER () AS promoted FROM counted

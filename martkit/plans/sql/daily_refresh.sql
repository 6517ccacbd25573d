-- replaces: raw_orders with latest_orders
-- replaces: raw_order_items with latest_order_items
-- replaces: raw_customers with latest_customers
-- replaces: raw_sellers with latest_sellers
-- replaces: raw_products with latest_products
-- replaces: raw_payments with latest_payments
-- replaces: raw_reviews with latest_reviews
-- uses: fct_orders
FROM fct_orders

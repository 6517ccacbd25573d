-- replaces: stg_orders with literal_status_orders
-- uses: dim_sellers
FROM dim_sellers

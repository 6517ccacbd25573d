-- The seller dimension after all changes.
-- replaces: raw_orders with changed_orders
-- uses: dim_sellers
FROM dim_sellers

-- replaces: raw_order_items with delivered_items
-- uses: stg_order_items
SELECT * EXCLUDE (is_latest) FROM stg_order_items

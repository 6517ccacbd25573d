-- uses: stg_order_items, stg_products, stg_sellers
SELECT
    order_id, order_item_id, product_id, product_category_name,
    seller_id, seller_city, seller_state, region AS seller_region,
    price, freight_value, total_item_cost, product_weight_g, product_volume_liters,
    has_invalid_values, shipping_limit_date
FROM stg_order_items
LEFT JOIN stg_products USING (product_id)
LEFT JOIN stg_sellers USING (seller_id)

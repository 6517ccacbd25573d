-- uses: stg_order_items, stg_orders, stg_customers, stg_sellers, zip_vectors
SELECT
    seller_state,
    customer_state,
    count() AS items_sold,
    coalesce(sum(price::DECIMAL(18, 2))::DOUBLE, 0) AS revenue,
    coalesce(sum(freight_value::DECIMAL(18, 2))::DOUBLE, 0) AS freight,
    count(list_distance(a.vector, b.vector)) AS located_items,
    avg(2 * 6371 * asin(list_distance(a.vector, b.vector) / 2)) AS avg_distance_km
FROM stg_order_items
JOIN stg_sellers USING (seller_id)
JOIN stg_orders USING (order_id)
JOIN stg_customers USING (customer_id)
LEFT JOIN zip_vectors a ON a.zip_code_prefix = seller_zip_code_prefix
LEFT JOIN zip_vectors b ON b.zip_code_prefix = customer_zip_code_prefix
GROUP BY ALL

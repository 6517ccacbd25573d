-- uses: int_orders_enhanced, int_order_items_enriched, stg_reviews
SELECT
    order_id, order_item_id, customer_id, seller_id, product_id,
    md5(customer_id) AS customer_key,
    md5(seller_id) AS seller_key,
    md5(product_id) AS product_key,
    strftime(order_purchase_timestamp, '%Y%m%d')::BIGINT AS date_key,
    order_status, price, freight_value,
    total_payment * total_item_cost / nullif(
        sum(total_item_cost::DECIMAL(18, 2)) OVER (PARTITION BY order_id), 0
    ) AS payment_value,
    review_score
FROM int_order_items_enriched
LEFT JOIN int_orders_enhanced USING (order_id)
LEFT JOIN (
    SELECT order_id, avg(review_score) AS review_score FROM stg_reviews GROUP BY ALL
) USING (order_id)

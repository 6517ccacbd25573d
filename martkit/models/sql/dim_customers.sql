-- uses: stg_customers, int_orders_enhanced, int_order_items_enriched, stg_reviews, bands
SELECT
    * EXCLUDE (customer_zip_code_prefix),
    (SELECT coalesce(arg_max(label, lower_limit), 'Low Value') FROM bands
     WHERE scale = 'customer' AND lower_limit <= total_lifetime_value) AS customer_segment
FROM stg_customers
LEFT JOIN (
    SELECT
        customer_id,
        count() AS total_orders,
        count() FILTER (delivered_on_time) AS on_time_orders,
        (200 * 100 * on_time_orders + total_orders)
            // nullif(2 * total_orders, 0) / 100 AS on_time_pct,
        count() FILTER (order_status = 'DELIVERED') AS completed_orders,
        count() FILTER (order_status IN ('CANCELED', 'UNAVAILABLE')) AS canceled_orders,
        max(order_purchase_timestamp) AS last_order_date,
        min(order_purchase_timestamp) AS first_order_date
    FROM int_orders_enhanced
    GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (
    SELECT
        customer_id,
        sum(total_item_cost::DECIMAL(18, 2))::DOUBLE AS total_lifetime_value,
        total_lifetime_value / count(total_item_cost) AS avg_order_value
    FROM int_orders_enhanced JOIN int_order_items_enriched USING (order_id)
    GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (
    SELECT
        customer_id,
        (200 * sum(review_score) + count(review_score))
            // nullif(2 * count(review_score), 0) / 100 AS avg_customer_rating,
        count(review_id) AS total_reviews,
        count() FILTER (review_score >= 4) AS positive_reviews
    FROM int_orders_enhanced LEFT JOIN stg_reviews USING (order_id)
    GROUP BY customer_id
) USING (customer_id)

-- uses: int_orders_enhanced, int_order_items_enriched, stg_reviews, bands
SELECT
    * EXCLUDE (order_delivered_carrier_date)
      RENAME (region AS customer_region, total_payment AS payment_amount),
    (SELECT coalesce(arg_max(label, lower_limit), 'No Rating') FROM bands
     WHERE scale = 'rating' AND lower_limit <= avg_rating) AS rating_category
FROM int_orders_enhanced
LEFT JOIN (
    SELECT
        order_id,
        count() AS item_count,
        sum(price::DECIMAL(18, 2))::DOUBLE AS total_items_price,
        sum(freight_value::DECIMAL(18, 2))::DOUBLE AS total_freight,
        sum(total_item_cost::DECIMAL(18, 2))::DOUBLE AS total_order_value,
        total_items_price / count(price) AS avg_item_price
    FROM int_order_items_enriched
    GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT
        order_id,
        len(scores) AS review_count,
        list_avg(scores) AS avg_rating,
        list_max(scores) AS max_rating,
        list_min(scores) AS min_rating
    FROM (SELECT order_id, list(review_score) AS scores FROM stg_reviews GROUP BY ALL)
) USING (order_id)

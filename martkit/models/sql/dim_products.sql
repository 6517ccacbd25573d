-- uses: stg_products, int_order_items_enriched, stg_reviews, bands
SELECT
    * RENAME (product_photos_qty AS photo_count),
    (SELECT coalesce(arg_max(label, lower_limit), 'Low Sales') FROM bands
     WHERE scale = 'sales' AND lower_limit <= total_items_sold) AS sales_category,
    (SELECT coalesce(arg_max(label, lower_limit), 'Not Rated') FROM bands
     WHERE scale = 'rating' AND lower_limit <= avg_rating) AS rating_category
FROM stg_products
LEFT JOIN (
    SELECT
        product_id,
        count(DISTINCT order_id) AS total_orders,
        count() AS total_items_sold,
        sum(cents) / 100 AS total_revenue,
        (2 * sum(cents) + sign(sum(cents)) * count(cents)) // (2 * count(cents)) / 100 AS avg_price,
        min(cents) / 100 AS min_price,
        max(cents) / 100 AS max_price,
        sum(total_item_cost::DECIMAL(18, 2))::DOUBLE AS total_cost_value
    FROM (SELECT *, (price * 100)::BIGINT AS cents FROM int_order_items_enriched)
    GROUP BY ALL
) USING (product_id)
LEFT JOIN (
    SELECT
        product_id,
        count(review_id) AS total_reviews,
        (200 * sum(review_score) + count(review_score))
            // nullif(2 * count(review_score), 0) / 100 AS avg_rating,
        count() FILTER (review_score >= 4) AS positive_reviews,
        count() FILTER (review_score <= 2) AS negative_reviews
    FROM int_order_items_enriched LEFT JOIN stg_reviews USING (order_id)
    GROUP BY ALL
) USING (product_id)

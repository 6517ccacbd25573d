-- uses: stg_sellers, int_orders_enhanced, int_order_items_enriched, stg_reviews, bands
SELECT
    * EXCLUDE (seller_zip_code_prefix),
    (SELECT coalesce(arg_max(label, lower_limit), 'Emerging') FROM bands
     WHERE scale = 'tier' AND lower_limit <= total_revenue) AS seller_tier,
    (SELECT coalesce(arg_max(label, lower_limit), 'Needs Improvement') FROM bands
     WHERE scale = 'delivery' AND lower_limit <= on_time_pct) AS delivery_performance
FROM stg_sellers
LEFT JOIN (
    SELECT
        seller_id,
        count(DISTINCT product_id) AS product_count,
        count(DISTINCT stg_products.product_category_name) AS category_count,
        (200 * sum(product_photos_qty) + count(product_photos_qty))
            // nullif(2 * count(product_photos_qty), 0) / 100 AS avg_photos_per_product
    FROM int_order_items_enriched LEFT JOIN stg_products USING (product_id)
    GROUP BY ALL
) USING (seller_id)
LEFT JOIN (
    SELECT
        seller_id,
        count(DISTINCT order_id) AS total_orders,
        count() AS total_items_sold,
        sum(cents) / 100 AS total_revenue,
        (2 * sum(cents) + sign(sum(cents)) * count(cents))
            // (2 * count(cents)) / 100 AS avg_item_price,
        sum(total_item_cost::DECIMAL(18, 2))::DOUBLE AS total_gross_cost
    FROM (SELECT *, (price * 100)::BIGINT AS cents FROM int_order_items_enriched)
    GROUP BY ALL
) USING (seller_id)
LEFT JOIN (
    SELECT
        seller_id,
        count() AS total_items_reviewed,
        count() FILTER (delivered_on_time) AS on_time_items,
        (200 * 100 * on_time_items + total_items_reviewed)
            // nullif(2 * total_items_reviewed, 0) / 100 AS on_time_pct,
        (200 * sum(days_late) + sign(sum(days_late)) * count(days_late))
            // (2 * count(days_late)) / 100 AS avg_days_late,
        (200 * sum(review_score) + count(review_score))
            // nullif(2 * count(review_score), 0) / 100 AS avg_seller_rating,
        count() FILTER (review_score >= 4) AS positive_reviews
    FROM int_order_items_enriched
    JOIN int_orders_enhanced USING (order_id)
    LEFT JOIN stg_reviews USING (order_id)
    GROUP BY seller_id
) USING (seller_id)

-- uses: int_orders_enhanced, int_order_items_enriched
SELECT
    customer_state,
    row_number() OVER (PARTITION BY customer_state ORDER BY count() DESC, product_category_name)
        AS rank,
    product_category_name,
    count() AS items_sold,
    sum(price::DECIMAL(18, 2))::DOUBLE AS revenue
FROM int_orders_enhanced JOIN int_order_items_enriched USING (order_id)
WHERE customer_state IS NOT NULL AND product_category_name IS NOT NULL
GROUP BY customer_state, product_category_name
QUALIFY rank <= 3

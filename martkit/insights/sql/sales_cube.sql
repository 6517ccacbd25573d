-- uses: int_orders_enhanced, int_order_items_enriched
SELECT
    grouping(purchase_month, region, product_category_name) AS level,
    purchase_month,
    region,
    product_category_name,
    count() AS items_sold,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_unique_id) AS buyer_count,
    coalesce(sum(price::DECIMAL(18, 2))::DOUBLE, 0) AS revenue,
    coalesce(sum(freight_value::DECIMAL(18, 2))::DOUBLE, 0) AS freight
FROM (
    SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month
    FROM int_orders_enhanced JOIN int_order_items_enriched USING (order_id)
)
GROUP BY CUBE (purchase_month, region, product_category_name)
HAVING count() > 0

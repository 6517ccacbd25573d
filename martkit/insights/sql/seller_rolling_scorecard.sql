-- uses: stg_orders, stg_order_items
WITH sales AS (
    SELECT *, order_purchase_timestamp::DATE AS sold
    FROM stg_order_items JOIN stg_orders USING (order_id)
)
SELECT
    d.seller_id,
    d.sold AS purchase_date,
    count() AS items_sold,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price::DECIMAL(18, 2))::DOUBLE, 0) AS revenue,
    avg((order_delivered_carrier_date > shipping_limit_date)::INT) AS late_shipment_rate
FROM (SELECT DISTINCT seller_id, sold FROM sales) d
JOIN sales s ON s.seller_id = d.seller_id AND s.sold BETWEEN d.sold - 29 AND d.sold
GROUP BY ALL

WITH baskets AS (
    SELECT *, count() OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT order_id, product_id FROM raw_order_items)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count() AS pair_orders,
    a.support AS orders_a,
    b.support AS orders_b,
    count() / a.support AS confidence,
    count() * (SELECT count(DISTINCT order_id) FROM baskets) / (a.support * b.support) AS lift
FROM baskets a JOIN baskets b USING (order_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count() >= 3

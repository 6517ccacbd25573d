-- uses: stg_order_items, bands
SELECT
    *,
    (SELECT coalesce(arg_max(label, lower_limit), 'Emerging') FROM bands
     WHERE scale = 'tier' AND lower_limit <= total_revenue) AS seller_tier
FROM (
    SELECT
        seller_id,
        count(DISTINCT order_id) AS total_orders,
        count() AS total_items_sold,
        sum(price::DECIMAL(18, 2))::DOUBLE AS total_revenue
    FROM stg_order_items
    GROUP BY ALL
)

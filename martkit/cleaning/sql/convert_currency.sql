-- uses: stg_orders
SELECT
    order_id, order_item_id, price, freight_value, purchase_date, rate_date, usd_per_brl,
    price * usd_per_brl AS price_usd,
    freight_value * usd_per_brl AS freight_usd
FROM raw_order_items
LEFT JOIN (
    SELECT order_id, min(order_purchase_timestamp)::DATE AS purchase_date
    FROM stg_orders
    GROUP BY ALL
) USING (order_id)
ASOF LEFT JOIN (FROM fx_rates WHERE usd_per_brl IS NOT NULL) ON purchase_date >= rate_date

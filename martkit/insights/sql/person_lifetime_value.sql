-- uses: stg_orders, stg_order_items, bands
WITH owned AS (
    SELECT
        *,
        bought::DATE - lag(bought::DATE) OVER (PARTITION BY customer_unique_id ORDER BY bought)
            AS gap
    FROM (
        SELECT DISTINCT customer_unique_id, order_id
        FROM stg_orders JOIN raw_customers USING (customer_id)
        WHERE customer_unique_id IS NOT NULL
    )
    JOIN (
        SELECT order_id, min(order_purchase_timestamp) AS bought FROM stg_orders GROUP BY ALL
    ) USING (order_id)
    LEFT JOIN (
        SELECT order_id, sum(total_item_cost::DECIMAL(18, 2)) AS amount
        FROM stg_order_items
        GROUP BY ALL
    ) USING (order_id)
)
SELECT
    *,
    (SELECT coalesce(arg_max(label, lower_limit), 'Low Value') FROM bands
     WHERE scale = 'customer' AND lower_limit <= lifetime_value) AS segment
FROM (
    SELECT
        customer_unique_id,
        count() AS order_count,
        coalesce(sum(amount), 0)::DOUBLE AS lifetime_value,
        lifetime_value / order_count AS value_per_order,
        min(bought) AS first_purchase,
        max(bought) AS last_purchase,
        max(gap) AS longest_gap_days
    FROM owned
    GROUP BY customer_unique_id
)

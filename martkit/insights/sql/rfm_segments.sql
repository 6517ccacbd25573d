-- uses: fct_orders
SELECT
    *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count() OVER () AS r_score,
    1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count() OVER () AS f_score,
    1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count() OVER () AS m_score,
    least(r_score, f_score, m_score) >= 4 AS is_vip
FROM (
    SELECT
        customer_unique_id,
        max(max(order_purchase_timestamp::DATE)) OVER () - max(order_purchase_timestamp::DATE)
            AS recency_days,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(total_order_value::DECIMAL(18, 2))::DOUBLE, 0) AS monetary
    FROM fct_orders
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
    GROUP BY customer_unique_id
)

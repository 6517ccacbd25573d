-- uses: stg_order_items
SELECT
    product_id,
    amount::DOUBLE AS revenue,
    row_number() OVER best_first AS rank,
    sum(amount) OVER best_first / sum(amount) OVER () AS cumulative_share,
    CASE
        WHEN sum(amount) OVER best_first - amount < 0.80 * sum(amount) OVER () THEN 'A'
        WHEN sum(amount) OVER best_first - amount < 0.95 * sum(amount) OVER () THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM (SELECT product_id, sum(price::DECIMAL(18, 2)) AS amount FROM stg_order_items GROUP BY ALL)
WHERE amount > 0
WINDOW best_first AS (ORDER BY amount DESC, product_id)

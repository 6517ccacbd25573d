-- The 42 declared tests.
-- uses: declared_columns
SELECT table_name, column_name, 'not_null' AS test, NULL AS accepted
FROM declared_columns
WHERE CASE table_name
    WHEN 'raw_orders' THEN column_name IN (
        'order_id', 'customer_id', 'order_purchase_timestamp', 'order_estimated_delivery_date'
    )
    WHEN 'raw_products' THEN column_name = 'product_id'
    WHEN 'raw_reviews' THEN column_name IN (
        'review_id', 'order_id', 'review_score', 'review_creation_date'
    )
    ELSE column_name NOT IN ('customer_unique_id', 'payment_type')
END
UNION ALL VALUES
    ('raw_orders', 'order_id', 'unique', NULL),
    ('raw_customers', 'customer_id', 'unique', NULL),
    ('raw_sellers', 'seller_id', 'unique', NULL),
    ('raw_products', 'product_id', 'unique', NULL),
    ('raw_category_names', 'product_category_name', 'unique', NULL),
    ('raw_orders', 'order_status', 'accepted_values', [
        'delivered', 'shipped', 'canceled', 'unavailable',
        'invoiced', 'processing', 'created', 'approved'
    ]),
    ('raw_payments', 'payment_type', 'accepted_values', [
        'credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'
    ])

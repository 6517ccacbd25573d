-- The columns of the nine source tables.
SELECT
    table_name,
    column_name,
    ordinal_position::BIGINT AS position,
    replace(lower(data_type), 'varchar', 'string') AS data_type
FROM information_schema.columns
WHERE table_name IN (
    'raw_orders', 'raw_order_items', 'raw_customers', 'raw_sellers', 'raw_products',
    'raw_payments', 'raw_reviews', 'raw_geolocation', 'raw_category_names'
)

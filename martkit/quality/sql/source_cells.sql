-- Every value of the nine source tables as text, and as a number if it is a finite one.
-- uses: declared_columns
WITH source_rows(table_name, r) AS (
    SELECT 'raw_orders', to_json(t) FROM (SELECT COLUMNS(*)::TEXT FROM raw_orders) t
    UNION ALL SELECT 'raw_order_items', to_json(t)
        FROM (SELECT COLUMNS(*)::TEXT FROM raw_order_items) t
    UNION ALL SELECT 'raw_customers', to_json(t) FROM (SELECT COLUMNS(*)::TEXT FROM raw_customers) t
    UNION ALL SELECT 'raw_sellers', to_json(t) FROM (SELECT COLUMNS(*)::TEXT FROM raw_sellers) t
    UNION ALL SELECT 'raw_products', to_json(t) FROM (SELECT COLUMNS(*)::TEXT FROM raw_products) t
    UNION ALL SELECT 'raw_payments', to_json(t) FROM (SELECT COLUMNS(*)::TEXT FROM raw_payments) t
    UNION ALL SELECT 'raw_reviews', to_json(t) FROM (SELECT COLUMNS(*)::TEXT FROM raw_reviews) t
    UNION ALL SELECT 'raw_geolocation', to_json(t)
        FROM (SELECT COLUMNS(*)::TEXT FROM raw_geolocation) t
    UNION ALL SELECT 'raw_category_names', to_json(t)
        FROM (SELECT COLUMNS(*)::TEXT FROM raw_category_names) t
)
SELECT
    d.*,
    r AS whole_row,
    if(data_type = 'double', nullif(r ->> column_name, 'nan'), r ->> column_name) AS value,
    if(data_type <> 'string' AND isfinite(try_cast(value AS DOUBLE)), value::DOUBLE, NULL) AS number
FROM declared_columns d LEFT JOIN source_rows USING (table_name)

SELECT
    * REPLACE (
        CASE
            WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(shipping_limit_date AS TIMESTAMP) END AS shipping_limit_date
    ),
    (price::DECIMAL(18, 2) + coalesce(freight_value, 0)::DECIMAL(18, 2))::DOUBLE AS total_item_cost,
    coalesce(price < 0 OR freight_value < 0, false) AS has_invalid_values
FROM raw_order_items
WHERE COLUMNS('^(order|product|seller)_id$') IS NOT NULL

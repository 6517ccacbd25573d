SELECT
    *,
    product_length_cm::DOUBLE * product_height_cm * product_width_cm / 1000
        AS product_volume_liters,
    (product_category_name || product_weight_g || product_length_cm) IS NULL AS incomplete_info
FROM raw_products
WHERE product_id IS NOT NULL

SELECT
    product_id,
    product_category_name,
    coalesce(english, product_category_name) AS product_category_name_english,
    english IS NOT NULL AS translated
FROM raw_products p, LATERAL (
    SELECT min(n.product_category_name_english) AS english
    FROM raw_category_names n
    WHERE n.product_category_name = p.product_category_name
)
WHERE product_id IS NOT NULL

-- uses: source_rules
SELECT o.*, concat_ws(',',
    if(order_id IS NULL, 'order_id_not_null', NULL),
    if(count(order_id) OVER (PARTITION BY order_id) > 1, 'order_id_unique', NULL),
    if(customer_id IS NULL, 'customer_id_not_null', NULL),
    if(NOT list_contains(accepted, order_status), 'order_status_accepted', NULL),
    if(order_purchase_timestamp IS NULL, 'order_purchase_timestamp_not_null', NULL),
    if(order_estimated_delivery_date IS NULL, 'order_estimated_delivery_date_not_null', NULL)
) AS failed_rules
FROM raw_orders o JOIN source_rules ON column_name = 'order_status'
QUALIFY failed_rules <> ''

-- replaces: stg_orders with literal_status_orders
-- uses: fct_orders
FROM fct_orders

-- replaces: raw_orders with changed_orders
-- uses: fct_orders
FROM fct_orders

-- uses: latest_changes
SELECT *, 'unchanged' AS action
FROM raw_orders ANTI JOIN latest_changes USING (order_id)
WHERE order_id IS NOT NULL
UNION ALL BY NAME
SELECT
    * EXCLUDE (changed_at, load_date),
    if(order_id IN (SELECT order_id FROM raw_orders), 'updated', 'inserted') AS action
FROM latest_changes

-- uses: latest_changes
SELECT
    order_id,
    change_id,
    changed_at,
    upper(order_status) AS order_status,
    CASE WHEN regexp_full_match(delivery, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
        THEN try_cast(delivery AS TIMESTAMP) END AS delivered_at,
    first_changed_at,
    change_count
FROM (SELECT *, order_delivered_customer_date AS delivery FROM latest_changes)
JOIN (
    SELECT order_id, min(changed_at) AS first_changed_at, count(DISTINCT change_id) AS change_count
    FROM order_changes
    GROUP BY ALL
) USING (order_id)

SELECT
    changed_at::DATE AS day,
    upper(order_status) AS order_status,
    count(DISTINCT change_id) FILTER (load_date - changed_at::DATE <= 3) AS change_count,
    count(DISTINCT change_id) FILTER (load_date - changed_at::DATE > 3) AS late_count
FROM order_changes
GROUP BY ALL

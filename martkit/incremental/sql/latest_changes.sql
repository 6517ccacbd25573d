-- Each order's winning change.
SELECT DISTINCT ON (order_id) *
FROM order_changes
WHERE order_id IS NOT NULL
ORDER BY changed_at DESC, change_id DESC

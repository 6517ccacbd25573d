-- The export's orders after all changes.
-- uses: merge_order_changes
SELECT * EXCLUDE (change_id, action) FROM merge_order_changes

SELECT DISTINCT ON (order_id) * FROM order_updates ORDER BY order_id, updated_at DESC, update_id DESC

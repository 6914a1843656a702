-- Every raw row with its table, its key, and all its columns as text.
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, customer_id AS key_value, to_json(r) AS record
FROM (SELECT COLUMNS(*)::TEXT FROM raw_customers) AS r
UNION ALL
SELECT 'raw_products', 'product_id', product_id, to_json(r)
FROM (SELECT COLUMNS(*)::TEXT FROM raw_products) AS r
UNION ALL
SELECT 'raw_orders', 'order_id', order_id, to_json(r)
FROM (SELECT COLUMNS(*)::TEXT FROM raw_orders) AS r
UNION ALL
SELECT 'raw_order_items', 'order_item_id', order_item_id, to_json(r)
FROM (SELECT COLUMNS(*)::TEXT FROM raw_order_items) AS r
UNION ALL
SELECT 'raw_payments', 'payment_id', payment_id, to_json(r)
FROM (SELECT COLUMNS(*)::TEXT FROM raw_payments) AS r

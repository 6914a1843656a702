SELECT *, count(*) AS n_records
FROM (
    SELECT 'raw_orders', 'customer_id', 'raw_customers', customer_id
    FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'raw_order_items', 'order_id', 'raw_orders', order_id
    FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'raw_order_items', 'product_id', 'raw_products', product_id
    FROM raw_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'raw_payments', 'order_id', 'raw_orders', order_id
    FROM raw_payments ANTI JOIN raw_orders USING (order_id)
) AS orphans(table_name, column_name, parent_table, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL

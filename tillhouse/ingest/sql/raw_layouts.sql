FROM (
    VALUES ('raw_customers', ['customer_id', 'first_name', 'last_name', 'email', 'country', 'signup_date']),
           ('raw_products', ['product_id', 'product_name', 'category', 'price', 'cost', 'created_at']),
           ('raw_orders', ['order_id', 'customer_id', 'order_status', 'order_timestamp']),
           ('raw_order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price']),
           ('raw_payments',
            ['payment_id', 'order_id', 'payment_method', 'amount', 'payment_status', 'payment_timestamp'])
) AS layouts(table_name, names)

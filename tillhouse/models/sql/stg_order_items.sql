SELECT *, (quantity * unit_price)::DECIMAL(28, 9) AS line_total FROM raw_order_items

-- uses: stg_order_items, stg_orders
SELECT product_id,
       ifnull(sum(quantity), 0)::BIGINT AS total_units_ordered,
       ifnull(sum(quantity) FILTER (order_status = 'returned'), 0)::BIGINT AS total_units_returned,
       ifnull(sum(line_total), 0) AS total_gross_sales,
       ifnull(sum(line_total) FILTER (order_status IN ('completed', 'shipped')), 0) AS net_sales_amount
FROM stg_order_items JOIN stg_orders USING (order_id)
WHERE product_id IS NOT NULL
GROUP BY product_id

-- uses: current_records
-- Stands in for the input table of this name in the statements that follow it.
SELECT document ->> 'order_item_id' AS order_item_id,
       document ->> 'order_id' AS order_id,
       document ->> 'product_id' AS product_id,
       try_cast(document ->> 'quantity' AS BIGINT) AS quantity,
       try_cast(document ->> 'unit_price' AS DECIMAL(28, 9)) AS unit_price
FROM current_records
WHERE target_table = 'raw_order_items'

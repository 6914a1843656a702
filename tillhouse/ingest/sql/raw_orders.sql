-- uses: current_records
-- Stands in for the input table of this name in the statements that follow it.
SELECT document ->> 'order_id' AS order_id,
       document ->> 'customer_id' AS customer_id,
       document ->> 'order_status' AS order_status,
       try_cast(document ->> 'order_timestamp' AS TIMESTAMPTZ) AS order_timestamp
FROM current_records
WHERE target_table = 'raw_orders'

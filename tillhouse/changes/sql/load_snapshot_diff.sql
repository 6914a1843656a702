-- uses: good_records
WITH exported AS (
    SELECT load_id, document ->> 'order_id' AS order_id, document ->> 'customer_id' AS customer_id,
           lower(trim(document ->> 'order_status', $white_space)) AS status,
           try_cast(document ->> 'order_timestamp' AS TIMESTAMPTZ) AS placed_at
    FROM good_records
    WHERE target_table = 'raw_orders'
    QUALIFY record_id = max(record_id) OVER (PARTITION BY load_id, order_id)
), earlier AS (
    FROM exported WHERE load_id = (SELECT min(load_id) FROM load_records WHERE target_table = 'raw_orders')
), later AS (
    FROM exported WHERE load_id = (SELECT max(load_id) FROM load_records WHERE target_table = 'raw_orders')
)
SELECT order_id,
       if(earlier.load_id IS NULL, 'inserted', if(later.load_id IS NULL, 'deleted', 'changed')) AS change,
       earlier.customer_id AS old_customer_id, later.customer_id AS new_customer_id,
       earlier.status AS old_status, later.status AS new_status,
       earlier.placed_at AS old_timestamp, later.placed_at AS new_timestamp
FROM earlier FULL JOIN later USING (order_id)
WHERE (old_customer_id, old_status, old_timestamp) IS DISTINCT FROM (new_customer_id, new_status, new_timestamp)

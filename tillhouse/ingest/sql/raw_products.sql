-- uses: current_records
-- Stands in for the input table of this name in the statements that follow it.
SELECT document ->> 'product_id' AS product_id,
       document ->> 'product_name' AS product_name,
       document ->> 'category' AS category,
       try_cast(document ->> 'price' AS DECIMAL(28, 9)) AS price,
       try_cast(document ->> 'cost' AS DECIMAL(28, 9)) AS cost,
       try_cast(document ->> 'created_at' AS TIMESTAMPTZ) AS created_at
FROM current_records
WHERE target_table = 'raw_products'

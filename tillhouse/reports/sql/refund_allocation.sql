-- uses: stg_orders, order_totals
WITH sold AS (
    SELECT order_id, product_id, ifnull(sum(line_total), 0) AS sales, ifnull(any_value(refunded), 0) AS refund
    FROM stg_order_items JOIN order_totals USING (order_id)
    WHERE product_id IS NOT NULL
      AND order_id IN (SELECT order_id FROM stg_orders WHERE order_status IN ('completed', 'shipped'))
    GROUP BY order_id, product_id
), scaled AS (
    SELECT *, (greatest(sales, 0) * 1000000000)::HUGEINT AS part FROM sold
), shared AS (
    SELECT *, (refund * 1000000000)::HUGEINT * part // nullif(sum(part) OVER (PARTITION BY order_id), 0) AS billionths,
           ifnull(round(billionths::DECIMAL(28, 0) * 0.000000001, 2), 0)::DECIMAL(38, 9) AS share
    FROM scaled
), settled AS (
    SELECT *, sales > 0 AND row_number() OVER (PARTITION BY order_id ORDER BY sales DESC, product_id) = 1 AS is_largest,
           share + if(is_largest, refund - sum(share) OVER (PARTITION BY order_id), 0) AS allocated
    FROM shared
)
SELECT product_id, sum(sales) AS sales_amount, sum(allocated) AS allocated_refund,
       sales_amount - allocated_refund AS sales_after_refunds
FROM settled
GROUP BY product_id

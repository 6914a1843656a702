-- uses: realised_sales, stg_products
WITH monthly AS (
    SELECT order_month, category, product_id,
           ifnull(sum(quantity), 0)::BIGINT AS units, ifnull(sum(line_total), 0) AS net_sales_amount
    FROM realised_sales
    JOIN (SELECT product_id, min(category) AS category FROM stg_products GROUP BY product_id) USING (product_id)
    WHERE order_month IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, category,
       (row_number() OVER (PARTITION BY order_month, category ORDER BY net_sales_amount DESC, product_id))::INT
           AS sales_rank,
       product_id, units, net_sales_amount
FROM monthly
QUALIFY sales_rank <= 10

-- uses: realised_sales
WITH sold AS (
    SELECT product_id, sum(line_total) AS net_sales_amount
    FROM realised_sales WHERE product_id IS NOT NULL GROUP BY product_id HAVING net_sales_amount > 0
)
SELECT *, row_number() OVER by_sales AS sales_rank, sum(net_sales_amount) OVER by_sales AS cumulative_sales,
       CASE WHEN 100 * (cumulative_sales - net_sales_amount) < 80 * sum(net_sales_amount) OVER () THEN 'A'
            WHEN 100 * (cumulative_sales - net_sales_amount) < 95 * sum(net_sales_amount) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM sold
WINDOW by_sales AS (ORDER BY net_sales_amount DESC, product_id)

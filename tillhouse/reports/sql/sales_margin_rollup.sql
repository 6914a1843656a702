-- uses: realised_sales, stg_customers, stg_products
SELECT CASE grouping(order_month, country, category)
           WHEN 0 THEN 'category' WHEN 1 THEN 'country' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       order_month, country, category,
       count(DISTINCT order_id) AS order_count,
       ifnull(sum(quantity), 0)::BIGINT AS units,
       ifnull(sum(line_total), 0) AS sales_amount,
       ifnull(sum(quantity * (unit_price - cost)), 0) AS gross_profit
FROM realised_sales
LEFT JOIN (SELECT customer_id, min(country) AS country FROM stg_customers GROUP BY customer_id) USING (customer_id)
LEFT JOIN (
    SELECT product_id, min(category) AS category, min(cost) AS cost FROM stg_products GROUP BY product_id
) USING (product_id)
GROUP BY ROLLUP (order_month, country, category)

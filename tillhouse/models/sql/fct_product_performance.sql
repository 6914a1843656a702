-- uses: dim_products, product_totals
SELECT *, round(total_units_returned / nullif(total_units_ordered, 0) * 100, 2) AS return_rate_percentage
FROM (
    SELECT product_id, product_name, category, margin_tier, price, cost, coalesce(COLUMNS('^(total|net)_'), 0)
    FROM dim_products LEFT JOIN product_totals USING (product_id)
)

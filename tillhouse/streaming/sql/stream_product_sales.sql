-- uses: product_totals
FROM product_totals

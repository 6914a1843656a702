-- DuckDB divides decimals in floating point, so the ratio is rounded in whole billionths.
WITH scaled AS (
    SELECT *, (price * 1000000000)::HUGEINT AS p, ((price - cost) * 1000000000)::HUGEINT AS m FROM raw_products
), ratios AS (
    SELECT *, sign(m) * sign(p) * ((2000000000 * abs(m) + abs(p)) // nullif(2 * abs(p), 0)) AS billionths FROM scaled
)
SELECT product_id,
       trim(product_name, $white_space) AS product_name,
       trim(category, $white_space) AS category,
       price,
       cost,
       (price - cost)::DECIMAL(28, 9) AS gross_margin_per_unit,
       round(billionths::DECIMAL(30, 0) * 0.0000001, 2)::DECIMAL(38, 2) AS margin_percentage,
       created_at
FROM ratios

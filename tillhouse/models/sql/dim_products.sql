-- uses: stg_products
SELECT * EXCLUDE (created_at),
       if(margin_percentage >= 50, 'High Margin', if(margin_percentage >= 30, 'Medium Margin', 'Standard Margin'))
           AS margin_tier,
       created_at
FROM stg_products

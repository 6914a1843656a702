-- uses: stg_payments
SELECT DISTINCT * FROM stg_payments

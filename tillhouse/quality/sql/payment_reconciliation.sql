-- uses: fct_orders
WITH compared AS (
    SELECT order_id, order_status,
           round(gross_order_amount, 2)::DECIMAL(38, 9) AS due, total_paid_amount AS paid,
           total_refunded_amount AS refunded,
           CASE WHEN order_status IN ('completed', 'shipped') THEN paid - due
                WHEN order_status = 'returned' THEN refunded - due
                WHEN order_status = 'cancelled' THEN paid - refunded END AS difference
    FROM fct_orders
)
SELECT order_id, order_status,
       CASE order_status WHEN 'returned' THEN 'refund_mismatch' WHEN 'cancelled' THEN 'cancelled_not_settled'
            ELSE if(paid > due, 'overpaid', if(paid = 0, 'unpaid', 'underpaid')) END AS finding,
       due, paid, refunded, difference
FROM compared
WHERE difference <> 0

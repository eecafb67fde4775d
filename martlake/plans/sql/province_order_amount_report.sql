-- needs: province_order_window
SELECT province_id, province_name, CAST(sum(order_amount) AS DECIMAL(18,2)) AS order_amount
FROM province_order_window GROUP BY province_id, province_name

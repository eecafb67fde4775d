-- needs: province_order_window
SELECT CAST(sum(order_amount) AS DECIMAL(18,2)) AS order_total_amount
FROM province_order_window WHERE cur_date = DATE '2026-03-10'

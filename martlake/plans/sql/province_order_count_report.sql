-- needs: province_order_window
SELECT province_id, province_name, CAST(sum(order_count) AS BIGINT) AS order_count
FROM province_order_window GROUP BY province_id, province_name

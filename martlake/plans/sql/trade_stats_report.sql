-- needs: province_order_window, order_users_window, refund_window
SELECT 'orders' AS type, CAST(coalesce(sum(order_count), 0) AS BIGINT) AS value
FROM province_order_window WHERE cur_date = DATE '2026-03-10'
UNION ALL
SELECT 'order_users', CAST(coalesce(sum(order_unique_user_count), 0) AS BIGINT)
FROM order_users_window WHERE cur_date = DATE '2026-03-10'
UNION ALL
SELECT 'refunds', CAST(coalesce(sum(refund_count), 0) AS BIGINT)
FROM refund_window WHERE cur_date = DATE '2026-03-10'
UNION ALL
SELECT 'refund_users', CAST(count(DISTINCT user_id) AS BIGINT)
FROM refund_window WHERE cur_date = DATE '2026-03-10'

-- needs: order_detail_fact, sku_dim_flat
WITH w AS (
  SELECT (ts // 10) * 10 AS ws, sku_id,
         CAST(sum(order_price * sku_num) AS DECIMAL(18,2)) AS original_amount,
         CAST(sum(coalesce(split_activity_amount, 0)) AS DECIMAL(18,2)) AS activity_reduce_amount,
         CAST(sum(coalesce(split_coupon_amount, 0)) AS DECIMAL(18,2)) AS coupon_reduce_amount,
         CAST(sum(split_total_amount) AS DECIMAL(18,2)) AS order_amount
  FROM order_detail_fact GROUP BY 1, 2
)
SELECT strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ws + 10) * 1000000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(make_timestamp(ws * 1000000) AS DATE) AS cur_date,
       w.sku_id, s.sku_name, s.spu_id, s.spu_name, s.tm_id AS trademark_id, s.tm_name AS trademark_name,
       s.category1_id, s.category1_name, s.category2_id, s.category2_name, s.category3_id,
       s.category3_name, original_amount, activity_reduce_amount, coupon_reduce_amount, order_amount
FROM w LEFT JOIN sku_dim_flat s ON s.sku_id = w.sku_id

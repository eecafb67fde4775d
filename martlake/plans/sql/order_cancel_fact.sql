-- needs: order_detail_fact
WITH cn AS (
  SELECT data['id'] AS order_id, data['operate_time'] AS cancel_time, ts
  FROM db_changes
  WHERE database = 'shop' AND data IS NOT NULL AND "table" = 'order_info' AND type = 'update'
    AND coalesce(map_contains(old, 'order_status'), false) AND old['order_status'] = '1001'
    AND data['order_status'] = '1003'
  QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY ts DESC, seq DESC) = 1
)
SELECT d.id, d.order_id, d.user_id, d.sku_id, d.sku_name, d.province_id, d.activity_id,
       d.activity_rule_id, d.coupon_id, substr(cn.cancel_time, 1, 10) AS date_id, cn.cancel_time,
       d.sku_num, TRY_CAST(d.order_price * d.sku_num AS DECIMAL(18,2)) AS split_original_amount,
       d.split_activity_amount, d.split_coupon_amount, d.split_total_amount, cn.ts
FROM order_detail_fact d JOIN cn ON d.order_id = cn.order_id

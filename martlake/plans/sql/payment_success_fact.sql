-- needs: order_detail_fact
WITH dic AS (
  SELECT row_key AS code, cells['dic_name'] AS name FROM dim_store WHERE sink_table = 'dim_base_dic'
),
p AS (
  SELECT data['order_id'] AS order_id, data['user_id'] AS user_id, data['payment_type'] AS code,
         data['callback_time'] AS payment_time, ts, seq
  FROM db_changes
  WHERE database = 'shop' AND data IS NOT NULL AND "table" = 'payment_info' AND type = 'update'
    AND coalesce(map_contains(old, 'payment_status'), false) AND data['payment_status'] = '1602'
),
m AS (
  SELECT d.*, p.user_id AS pay_user, p.code, dic.name, p.payment_time, p.ts AS pay_ts
  FROM order_detail_fact d
  JOIN p ON d.order_id = p.order_id AND d.ts <= p.ts + 900
  JOIN dic ON dic.code = p.code
  QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY p.ts DESC, p.seq DESC) = 1
)
SELECT id, order_id, pay_user AS user_id, sku_id, sku_name, province_id, activity_id,
       activity_rule_id, coupon_id, code AS payment_type_code, name AS payment_type_name,
       payment_time, order_price, sku_num, split_total_amount, split_activity_amount,
       split_coupon_amount, pay_ts AS ts
FROM m

WITH c AS (
  SELECT * FROM db_changes WHERE database = 'shop' AND data IS NOT NULL AND type = 'insert'
),
d AS (
  SELECT data['id'] AS id, data['order_id'] AS order_id, data['sku_id'] AS sku_id,
         data['sku_name'] AS sku_name, TRY_CAST(trim(data['order_price']) AS DECIMAL(18,2)) AS order_price,
         TRY_CAST(trim(data['sku_num']) AS BIGINT) AS sku_num, data['create_time'] AS create_time,
         TRY_CAST(trim(data['split_total_amount']) AS DECIMAL(18,2)) AS split_total_amount,
         TRY_CAST(trim(data['split_activity_amount']) AS DECIMAL(18,2)) AS split_activity_amount,
         TRY_CAST(trim(data['split_coupon_amount']) AS DECIMAL(18,2)) AS split_coupon_amount, ts
  FROM c WHERE "table" = 'order_detail'
  QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY ts DESC, seq DESC) = 1
),
a AS (
  SELECT data['order_detail_id'] AS id, data['activity_id'] AS activity_id,
         data['activity_rule_id'] AS activity_rule_id
  FROM c WHERE "table" = 'order_detail_activity'
  QUALIFY row_number() OVER (PARTITION BY data['order_detail_id'] ORDER BY ts DESC, seq DESC) = 1
),
cp AS (
  SELECT data['order_detail_id'] AS id, data['coupon_id'] AS coupon_id
  FROM c WHERE "table" = 'order_detail_coupon'
  QUALIFY row_number() OVER (PARTITION BY data['order_detail_id'] ORDER BY ts DESC, seq DESC) = 1
),
o AS (
  SELECT data['id'] AS order_id, data['user_id'] AS user_id, data['province_id'] AS province_id
  FROM c WHERE "table" = 'order_info'
  QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY ts DESC, seq DESC) = 1
)
SELECT d.id, d.order_id, d.sku_id, o.user_id, o.province_id, a.activity_id, a.activity_rule_id,
       cp.coupon_id, d.sku_name, d.order_price, d.sku_num, d.create_time, d.split_total_amount,
       d.split_activity_amount, d.split_coupon_amount, d.ts
FROM d JOIN o ON d.order_id = o.order_id
LEFT JOIN a ON a.id = d.id
LEFT JOIN cp ON cp.id = d.id

WITH c AS (
  SELECT * FROM db_changes WHERE database = 'shop' AND data IS NOT NULL AND type = 'update'
),
dic AS (
  SELECT row_key AS code, cells['dic_name'] AS name FROM dim_store WHERE sink_table = 'dim_base_dic'
),
p AS (
  SELECT data['id'] AS id, data['order_id'] AS order_id, data['sku_id'] AS sku_id,
         data['payment_type'] AS code, data['callback_time'] AS callback_time,
         TRY_CAST(trim(data['total_amount']) AS DECIMAL(18,2)) AS refund_amount, ts, seq
  FROM c WHERE "table" = 'refund_payment'
    AND coalesce(map_contains(old, 'refund_status'), false) AND data['refund_status'] = '1602'
),
rq AS (
  SELECT data['order_id'] AS order_id, data['sku_id'] AS sku_id, data['user_id'] AS user_id,
         TRY_CAST(trim(data['refund_num']) AS BIGINT) AS refund_num, ts, seq
  FROM c WHERE "table" = 'order_refund_info'
    AND coalesce(map_contains(old, 'refund_status'), false) AND data['refund_status'] = '0705'
),
o AS (
  SELECT data['id'] AS order_id, data['province_id'] AS province_id, ts, seq
  FROM c WHERE "table" = 'order_info'
    AND coalesce(map_contains(old, 'order_status'), false) AND data['order_status'] = '1006'
)
SELECT p.id, rq.user_id, p.order_id, p.sku_id, o.province_id, p.code AS payment_type_code,
       dic.name AS payment_type_name, substr(p.callback_time, 1, 10) AS date_id, p.callback_time,
       rq.refund_num, p.refund_amount, p.ts
FROM p JOIN dic ON dic.code = p.code
JOIN rq ON rq.order_id = p.order_id AND rq.sku_id = p.sku_id
JOIN o ON o.order_id = p.order_id
QUALIFY row_number() OVER (PARTITION BY p.id
                           ORDER BY p.ts DESC, p.seq DESC, rq.ts DESC, rq.seq DESC, o.ts DESC, o.seq DESC) = 1

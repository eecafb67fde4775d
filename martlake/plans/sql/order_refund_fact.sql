WITH c AS (
  SELECT DISTINCT ON (seq) * FROM db_changes WHERE database = 'shop' AND data IS NOT NULL
),
dic AS (
  SELECT row_key AS code, cells['dic_name'] AS name FROM dim_store WHERE sink_table = 'dim_base_dic'
),
rq AS (SELECT * FROM c WHERE "table" = 'order_refund_info' AND type = 'insert'),
tr AS (
  SELECT data['id'] AS order_id, data['province_id'] AS province_id, seq AS status_seq FROM c
  WHERE "table" = 'order_info' AND type = 'update'
    AND coalesce(map_contains(old, 'order_status'), false) AND data['order_status'] = '1005'
)
SELECT rq.data['id'] AS id, rq.data['user_id'] AS user_id, rq.data['order_id'] AS order_id,
       rq.data['sku_id'] AS sku_id, tr.province_id, substr(rq.data['create_time'], 1, 10) AS date_id,
       rq.data['create_time'] AS create_time, rq.data['refund_type'] AS refund_type_code,
       d1.name AS refund_type_name, rq.data['refund_reason_type'] AS refund_reason_type_code,
       d2.name AS refund_reason_type_name, rq.data['refund_reason_txt'] AS refund_reason_txt,
       TRY_CAST(trim(rq.data['refund_num']) AS BIGINT) AS refund_num,
       TRY_CAST(trim(rq.data['refund_amount']) AS DECIMAL(18,2)) AS refund_amount,
       rq.ts, rq.seq, tr.status_seq
FROM rq JOIN tr ON rq.data['order_id'] = tr.order_id
JOIN dic d1 ON d1.code = rq.data['refund_type']
JOIN dic d2 ON d2.code = rq.data['refund_reason_type']

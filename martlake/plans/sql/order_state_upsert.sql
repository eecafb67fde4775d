SELECT data['id'] AS order_id, data['user_id'] AS user_id, data['province_id'] AS province_id,
       data['order_status'] AS order_status, TRY_CAST(trim(data['total_amount']) AS DECIMAL(18,2)) AS total_amount,
       data['create_time'] AS create_time, data['operate_time'] AS operate_time,
       ts AS last_ts, seq AS last_seq
FROM db_changes
WHERE database = 'shop' AND data IS NOT NULL AND "table" = 'order_info'
  AND type IN ('insert', 'update', 'delete', 'bootstrap-insert') AND data['id'] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY ts DESC, seq DESC) = 1 AND type <> 'delete'

SELECT data['id'] AS cart_id, data['user_id'] AS user_id, data['sku_id'] AS sku_id,
       TRY_CAST(trim(data['sku_num']) AS BIGINT) AS sku_num, data['is_checked'] AS is_checked,
       data['is_ordered'] AS is_ordered, ts AS last_ts, seq AS last_seq
FROM db_changes
WHERE database = 'shop' AND data IS NOT NULL AND "table" = 'cart_info'
  AND type IN ('insert', 'update', 'delete', 'bootstrap-insert') AND data['id'] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY data['id'] ORDER BY ts DESC, seq DESC) = 1 AND type <> 'delete'

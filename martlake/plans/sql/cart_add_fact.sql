WITH c AS (
  SELECT DISTINCT ON (seq) *, TRY_CAST(trim(data['sku_num']) AS BIGINT) AS new_n,
         TRY_CAST(trim(old['sku_num']) AS BIGINT) AS old_n
  FROM db_changes
  WHERE database = 'shop' AND data IS NOT NULL AND "table" = 'cart_info' AND type IN ('insert', 'update')
)
SELECT data['id'] AS id, data['user_id'] AS user_id, data['sku_id'] AS sku_id,
       data['cart_price'] AS cart_price,
       CASE WHEN type = 'insert' THEN new_n ELSE new_n - old_n END AS sku_num,
       data['sku_name'] AS sku_name, data['is_checked'] AS is_checked,
       data['create_time'] AS create_time, data['operate_time'] AS operate_time,
       data['is_ordered'] AS is_ordered, data['order_time'] AS order_time,
       data['source_type'] AS source_type, data['source_id'] AS source_id, ts, seq
FROM c
WHERE type = 'insert' OR (old['sku_num'] IS NOT NULL AND new_n - old_n > 0)

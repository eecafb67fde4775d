WITH ch AS (
  SELECT DISTINCT ON (seq) *, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS cur_date
  FROM db_changes WHERE database = 'shop' AND data IS NOT NULL AND ts IS NOT NULL
),
parts AS (
  SELECT cur_date, 'order' AS kind, data['id'] AS id, data['user_id'] AS user_id, NULL AS amount
  FROM ch WHERE "table" = 'order_info' AND type = 'insert'
  UNION ALL
  SELECT cur_date, 'line', NULL, NULL, TRY_CAST(trim(data['split_total_amount']) AS DECIMAL(18,2))
  FROM ch WHERE "table" = 'order_detail' AND type = 'insert'
  UNION ALL
  SELECT cur_date, 'payment', data['order_id'], data['user_id'], TRY_CAST(trim(data['total_amount']) AS DECIMAL(18,2))
  FROM ch WHERE "table" = 'payment_info' AND type = 'update' AND list_contains(map_keys(old), 'payment_status')
    AND data['payment_status'] = '1602'
  UNION ALL
  SELECT cur_date, 'refund', data['order_id'], data['user_id'], NULL
  FROM ch WHERE "table" = 'order_refund_info' AND type = 'insert'
)
SELECT cur_date,
       count(DISTINCT id) FILTER (kind = 'order') AS order_count,
       count(DISTINCT user_id) FILTER (kind = 'order') AS order_user_count,
       coalesce(sum(amount) FILTER (kind = 'line'), 0)::DECIMAL(18,2) AS order_amount,
       count(DISTINCT id) FILTER (kind = 'payment') AS payment_count,
       count(DISTINCT user_id) FILTER (kind = 'payment') AS payment_user_count,
       coalesce(sum(amount) FILTER (kind = 'payment'), 0)::DECIMAL(18,2) AS payment_amount,
       count(DISTINCT id) FILTER (kind = 'refund') AS refund_count,
       count(DISTINCT user_id) FILTER (kind = 'refund') AS refund_user_count
FROM parts WHERE id IS NOT NULL OR user_id IS NOT NULL OR amount IS NOT NULL
GROUP BY cur_date

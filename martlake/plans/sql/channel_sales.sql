-- needs: order_detail_fact, traffic_log_split
WITH orders AS (
  SELECT order_id, min(user_id) AS user_id, min(ts) AS ts, coalesce(sum(split_total_amount), 0) AS amount
  FROM order_detail_fact GROUP BY order_id
),
credited AS (
  SELECT DISTINCT ON (o.order_id) o.*, v.common.ch AS ch
  FROM orders o LEFT JOIN traffic_log_split v ON v.common.uid = o.user_id AND v.ts <= o.ts * 1000
  ORDER BY o.order_id, v.ts DESC NULLS LAST, v.seq DESC
)
SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS cur_date, ch, count(*) AS order_count,
       count(DISTINCT user_id) AS buyer_count, sum(amount)::DECIMAL(18,2) AS order_amount
FROM credited GROUP BY 1, 2

WITH v AS (
  SELECT detail_id, seq, any_value(sku_id) AS sku_id, any_value(ts) AS ts,
    coalesce(any_value(try_cast(order_price AS decimal(18,2)) * sku_num), 0) AS o,
    coalesce(any_value(try_cast(split_activity_amount AS decimal(18,2))), 0) AS a,
    coalesce(any_value(try_cast(split_coupon_amount AS decimal(18,2))), 0) AS c,
    coalesce(any_value(try_cast(split_total_amount AS decimal(18,2))), 0) AS t
  FROM order_line_versions GROUP BY detail_id, seq)
SELECT detail_id, seq,
  CASE WHEN row_number() OVER w = 1 THEN sku_id ELSE lag(sku_id) OVER w END AS sku_id,
  CASE WHEN row_number() OVER w = 1 THEN ts ELSE lag(ts) OVER w END AS ts,
  CAST(o - coalesce(lag(o) OVER w, 0) AS decimal(18,2)) AS original_amount,
  CAST(a - coalesce(lag(a) OVER w, 0) AS decimal(18,2)) AS activity_reduce_amount,
  CAST(c - coalesce(lag(c) OVER w, 0) AS decimal(18,2)) AS coupon_reduce_amount,
  CAST(t - coalesce(lag(t) OVER w, 0) AS decimal(18,2)) AS order_amount
FROM v WINDOW w AS (PARTITION BY detail_id ORDER BY seq)

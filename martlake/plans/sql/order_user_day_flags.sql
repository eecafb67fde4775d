-- needs: order_detail_fact
WITH f AS (
  SELECT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, min(ts) AS first_ts
  FROM order_detail_fact WHERE user_id IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, day, first_ts, (lag(day) OVER w) IS NULL AS is_new, lag(day) OVER w AS prev_day
FROM f WINDOW w AS (PARTITION BY user_id ORDER BY day)

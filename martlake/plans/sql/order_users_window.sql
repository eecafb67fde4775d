-- needs: order_detail_fact
WITH f AS (
  SELECT user_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, min(ts) AS ts
  FROM order_detail_fact WHERE user_id IS NOT NULL GROUP BY 1, 2
),
g AS (SELECT *, lag(day) OVER (PARTITION BY user_id ORDER BY day) AS prev_day FROM f)
SELECT strftime(make_timestamp((ts // 5) * 5 * 1000000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp(((ts // 5) * 5 + 5) * 1000000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(make_timestamp((ts // 5) * 5 * 1000000) AS DATE) AS cur_date,
       count(*) AS order_unique_user_count, count(*) FILTER (WHERE prev_day IS NULL) AS order_new_user_count
FROM g GROUP BY ts // 5

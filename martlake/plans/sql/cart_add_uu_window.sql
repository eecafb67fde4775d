-- needs: cart_add_fact
WITH f AS (
  SELECT * FROM cart_add_fact WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, CAST(make_timestamp(ts * 1000000) AS DATE)
                             ORDER BY ts, seq) = 1
)
SELECT strftime(make_timestamp((ts // 5) * 5 * 1000000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp(((ts // 5) * 5 + 5) * 1000000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(make_timestamp((ts // 5) * 5 * 1000000) AS DATE) AS cur_date,
       count(*) AS cart_add_uu_ct
FROM f GROUP BY ts // 5

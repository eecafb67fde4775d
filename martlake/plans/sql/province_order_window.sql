-- needs: order_detail_fact
WITH w AS (
  SELECT (ts // 5) * 5 AS ws, province_id, count(DISTINCT order_id) AS order_count,
         CAST(sum(split_total_amount) AS DECIMAL(18,2)) AS order_amount
  FROM order_detail_fact GROUP BY 1, 2
),
prov AS (
  SELECT row_key AS province_id, cells['name'] AS province_name FROM dim_store
  WHERE sink_table = 'dim_base_province'
)
SELECT strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ws + 5) * 1000000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(make_timestamp(ws * 1000000) AS DATE) AS cur_date,
       w.province_id, prov.province_name, order_count, order_amount
FROM w LEFT JOIN prov ON prov.province_id = w.province_id

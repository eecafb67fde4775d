-- needs: order_refund_fact
WITH d AS (SELECT sink_table, row_key, cells FROM dim_store),
sku AS (
  SELECT row_key AS sku_id, cells['tm_id'] AS trademark_id, cells['category3_id'] AS category3_id
  FROM d WHERE sink_table = 'dim_sku_info'
),
w AS (
  SELECT (f.ts // 10) * 10 AS ws, f.user_id, sku.trademark_id, sku.category3_id,
         count(DISTINCT f.order_id) AS refund_count
  FROM order_refund_fact f LEFT JOIN sku ON sku.sku_id = f.sku_id GROUP BY ALL
)
SELECT strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ws + 10) * 1000000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(make_timestamp(ws * 1000000) AS DATE) AS cur_date,
       w.user_id, w.trademark_id, tm.cells['tm_name'] AS trademark_name,
       c2.cells['category1_id'] AS category1_id, c1.cells['name'] AS category1_name,
       c3.cells['category2_id'] AS category2_id, c2.cells['name'] AS category2_name,
       w.category3_id, c3.cells['name'] AS category3_name, w.refund_count
FROM w
LEFT JOIN (SELECT * FROM d WHERE sink_table = 'dim_base_trademark') tm ON tm.row_key = w.trademark_id
LEFT JOIN (SELECT * FROM d WHERE sink_table = 'dim_base_category3') c3 ON c3.row_key = w.category3_id
LEFT JOIN (SELECT * FROM d WHERE sink_table = 'dim_base_category2') c2 ON c2.row_key = c3.cells['category2_id']
LEFT JOIN (SELECT * FROM d WHERE sink_table = 'dim_base_category1') c1 ON c1.row_key = c2.cells['category1_id']

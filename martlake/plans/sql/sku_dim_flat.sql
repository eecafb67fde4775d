WITH d AS (SELECT sink_table, row_key, cells FROM dim_store)
SELECT sku.row_key AS sku_id, sku.cells['sku_name'] AS sku_name, sku.cells['spu_id'] AS spu_id,
       spu.cells['spu_name'] AS spu_name, sku.cells['tm_id'] AS tm_id, tm.cells['tm_name'] AS tm_name,
       sku.cells['category3_id'] AS category3_id, c3.cells['name'] AS category3_name,
       c3.cells['category2_id'] AS category2_id, c2.cells['name'] AS category2_name,
       c2.cells['category1_id'] AS category1_id, c1.cells['name'] AS category1_name
FROM (SELECT * FROM d WHERE sink_table = 'dim_sku_info') sku
LEFT JOIN (SELECT * FROM d WHERE sink_table = 'dim_spu_info') spu ON spu.row_key = sku.cells['spu_id']
LEFT JOIN (SELECT * FROM d WHERE sink_table = 'dim_base_trademark') tm ON tm.row_key = sku.cells['tm_id']
LEFT JOIN (SELECT * FROM d WHERE sink_table = 'dim_base_category3') c3 ON c3.row_key = sku.cells['category3_id']
LEFT JOIN (SELECT * FROM d WHERE sink_table = 'dim_base_category2') c2 ON c2.row_key = c3.cells['category2_id']
LEFT JOIN (SELECT * FROM d WHERE sink_table = 'dim_base_category1') c1 ON c1.row_key = c2.cells['category1_id']

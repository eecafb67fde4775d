-- needs: order_detail_fact, sku_dim_flat
SELECT d.id, d.order_id, d.user_id, d.sku_id, d.province_id, prov.cells['name'] AS province_name,
       s.spu_id, s.spu_name, s.tm_id, s.tm_name, s.category1_id, s.category1_name,
       s.category2_id, s.category2_name, s.category3_id, s.category3_name, d.split_total_amount, d.ts
FROM order_detail_fact d
LEFT JOIN sku_dim_flat s ON s.sku_id = d.sku_id
LEFT JOIN (SELECT * FROM dim_store WHERE sink_table = 'dim_base_province') prov ON prov.row_key = d.province_id

WITH c AS (
  SELECT DISTINCT ON (seq) * FROM db_changes
  WHERE database = 'shop' AND data IS NOT NULL AND "table" = 'comment_info' AND type = 'insert'
),
dic AS (
  SELECT row_key AS code, cells['dic_name'] AS name FROM dim_store WHERE sink_table = 'dim_base_dic'
)
SELECT data['id'] AS id, data['user_id'] AS user_id, data['nick_name'] AS nick_name,
       data['sku_id'] AS sku_id, data['spu_id'] AS spu_id, data['order_id'] AS order_id,
       data['appraise'] AS appraise_code, dic.name AS appraise_name, data['comment_txt'] AS comment_txt,
       data['create_time'] AS create_time, ts, seq
FROM c JOIN dic ON dic.code = c.data['appraise']

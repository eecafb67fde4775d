WITH m AS (
  SELECT "partition", "offset", value FROM topic_messages
  WHERE topic = 'topic_log' AND value IS NOT NULL AND json_valid(value)
    AND json_type(value) = 'OBJECT'
)
SELECT "partition", "offset",
       json_transform(json_extract(value, '$.common'),
         '{"mid":"VARCHAR","uid":"VARCHAR","sid":"VARCHAR","vc":"VARCHAR","ch":"VARCHAR","ar":"VARCHAR","is_new":"VARCHAR"}') AS common,
       json_transform(json_extract(value, '$.page'),
         '{"page_id":"VARCHAR","last_page_id":"VARCHAR","item":"VARCHAR","item_type":"VARCHAR","during_time":"BIGINT"}') AS page,
       json_transform(json_extract(value, '$.start'), '"MAP(VARCHAR, VARCHAR)"') AS start,
       json_transform(json_extract(value, '$.err'), '"MAP(VARCHAR, VARCHAR)"') AS err,
       json_transform(json_extract(value, '$.displays'), '["MAP(VARCHAR, VARCHAR)"]') AS displays,
       json_transform(json_extract(value, '$.actions'), '["MAP(VARCHAR, VARCHAR)"]') AS actions,
       CAST(json_extract(value, '$.ts') AS BIGINT) AS ts
FROM m
WHERE json_type(value, '$.common') = 'OBJECT' AND json_type(value, '$.common.mid') = 'VARCHAR'
  AND json_extract_string(value, '$.common.mid') <> ''
  AND json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')

WITH v AS (
  SELECT DISTINCT ON (seq) seq, ts, page.item AS item FROM app_log
  WHERE common IS NOT NULL AND ts IS NOT NULL AND common.mid IS NOT NULL AND common.mid <> ''
    AND start IS NULL AND page IS NOT NULL AND page.last_page_id IN ('search', 'home')
    AND page.item_type = 'keyword' AND page.item IS NOT NULL
)
SELECT seq, ts, unnest(list_distinct(regexp_extract_all(lower(item), '\p{Han}+|(?:[^\P{L}\p{Han}]|\p{Nd})+'))) AS keyword
FROM v

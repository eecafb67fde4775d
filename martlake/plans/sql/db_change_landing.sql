SELECT DISTINCT ON (seq) "table", type, ts, make_timestamp(ts * 1000000) AS et, data, old, seq
FROM db_changes
WHERE database = 'shop' AND type IS NOT NULL AND type NOT IN ('bootstrap-start', 'bootstrap-complete')
  AND data IS NOT NULL AND cardinality(data) > 0

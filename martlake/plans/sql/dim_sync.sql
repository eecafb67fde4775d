-- needs: dim_rules_current
WITH ch AS (
  SELECT r.sink_table, c.data[r.sink_row_key] AS row_key, c.type, c.data, r.sink_columns,
         r.sink_row_key, c.ts, c.seq
  FROM db_changes c JOIN dim_rules_current r ON c."table" = r.source_table
  WHERE c.database = 'shop' AND c.type IN ('insert', 'update', 'delete', 'bootstrap-insert')
    AND c.data IS NOT NULL AND c.data[r.sink_row_key] IS NOT NULL
),
last_change AS (
  SELECT sink_table, row_key, type AS last_type FROM ch
  QUALIFY row_number() OVER (PARTITION BY sink_table, row_key ORDER BY ts DESC, seq DESC) = 1
),
dels AS (
  SELECT sink_table, row_key, ts AS dts, seq AS dseq FROM ch WHERE type = 'delete'
  QUALIFY row_number() OVER (PARTITION BY sink_table, row_key ORDER BY ts DESC, seq DESC) = 1
),
base AS (
  SELECT s.sink_table, s.row_key, s.cells FROM dim_store s
  WHERE s.sink_table IN (SELECT sink_table FROM dim_rules_current)
),
entries AS (
  SELECT b.sink_table, b.row_key, e.key AS k, e.value AS v,
         -9223372036854775808 AS ts, -9223372036854775808 AS seq
  FROM base b, unnest(map_entries(b.cells)) AS t(e)
  WHERE NOT EXISTS (SELECT 1 FROM dels d WHERE d.sink_table = b.sink_table AND d.row_key = b.row_key)
  UNION ALL
  SELECT ch.sink_table, ch.row_key, e.key AS k, e.value AS v, ch.ts, ch.seq
  FROM ch LEFT JOIN dels d ON d.sink_table = ch.sink_table AND d.row_key = ch.row_key,
       unnest(map_entries(ch.data)) AS t(e)
  WHERE ch.type <> 'delete'
    AND (d.dts IS NULL OR ch.ts > d.dts OR (ch.ts = d.dts AND ch.seq > d.dseq))
    AND list_contains(string_split(ch.sink_columns, ','), e.key) AND e.key <> ch.sink_row_key
    AND e.value IS NOT NULL
),
cells AS (
  SELECT sink_table, row_key, map_from_entries(list({'k': k, 'v': v})) AS cells FROM (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY sink_table, row_key, k ORDER BY ts DESC, seq DESC) = 1)
  GROUP BY sink_table, row_key
),
present AS (
  SELECT coalesce(b.sink_table, l.sink_table) AS sink_table, coalesce(b.row_key, l.row_key) AS row_key
  FROM (SELECT sink_table, row_key FROM base) b
  FULL JOIN last_change l ON l.sink_table = b.sink_table AND l.row_key = b.row_key
  WHERE l.last_type IS NULL OR l.last_type <> 'delete'
)
SELECT p.sink_table, p.row_key, c.cells
FROM present p LEFT JOIN cells c ON c.sink_table = p.sink_table AND c.row_key = p.row_key

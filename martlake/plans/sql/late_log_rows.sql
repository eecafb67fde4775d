WITH v AS (
  SELECT DISTINCT ON (seq) seq, ts FROM app_log
  WHERE common IS NOT NULL AND ts IS NOT NULL AND common.mid IS NOT NULL AND common.mid <> ''
    AND start IS NULL AND page IS NOT NULL
),
s AS (
  SELECT seq, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark
  FROM v
)
SELECT seq, ts, watermark, watermark - ts AS lateness_ms FROM s
WHERE (ts // 5000) * 5000 + 5000 <= watermark

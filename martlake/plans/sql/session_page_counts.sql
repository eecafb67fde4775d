WITH v AS (
  SELECT DISTINCT ON (seq) * FROM app_log
  WHERE common IS NOT NULL AND ts IS NOT NULL AND common.mid IS NOT NULL AND common.mid <> ''
    AND start IS NULL AND page IS NOT NULL AND common.sid IS NOT NULL
)
SELECT sid, ch, vc, ar, first_ts, last_ts, page_count, page_count = 1 AS is_bounce FROM (
  SELECT common.sid AS sid, common.ch AS ch, common.vc AS vc, common.ar AS ar,
         min(ts) OVER w AS first_ts, max(ts) OVER w AS last_ts, count(*) OVER w AS page_count,
         row_number() OVER (PARTITION BY common.sid ORDER BY ts, seq) AS rn
  FROM v WINDOW w AS (PARTITION BY common.sid))
WHERE rn = 1

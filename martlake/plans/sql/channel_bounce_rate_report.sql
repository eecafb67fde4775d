-- needs: traffic_window, session_page_counts
WITH t AS (
  SELECT ch, sum(sv_ct) AS s FROM traffic_window WHERE cur_date = DATE '2026-03-10' GROUP BY ch
),
b AS (
  SELECT ch, count(*) AS n FROM session_page_counts
  WHERE is_bounce AND CAST(make_timestamp(first_ts * 1000) AS DATE) = DATE '2026-03-10' GROUP BY ch
)
SELECT t.ch, CASE WHEN t.s = 0 THEN NULL ELSE coalesce(b.n, 0)::DOUBLE / t.s END AS uj_rate
FROM t LEFT JOIN b ON t.ch IS NOT DISTINCT FROM b.ch
ORDER BY uj_rate DESC NULLS LAST, t.ch ASC NULLS LAST

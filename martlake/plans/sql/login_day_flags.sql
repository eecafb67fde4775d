-- needs: repaired_log, traffic_log_split
WITH f AS (
  SELECT common.uid AS uid, CAST(make_timestamp(ts * 1000) AS DATE) AS day, min(ts) AS first_ts
  FROM traffic_log_split
  WHERE common.uid IS NOT NULL AND (page.last_page_id IS NULL OR page.last_page_id = 'login')
  GROUP BY 1, 2
),
g AS (SELECT *, lag(day) OVER (PARTITION BY uid ORDER BY day) AS prev_day FROM f)
SELECT uid, day, first_ts, prev_day, coalesce(day - prev_day >= 8, false) AS is_return FROM g

-- needs: repaired_log, traffic_log_split
WITH p AS (
  SELECT common.mid AS mid, common.sid AS sid, common.vc AS vc, common.ch AS ch, common.ar AS ar,
         common.is_new AS is_new, page.during_time AS dt, ts, seq,
         CAST(make_timestamp(ts * 1000) AS DATE) AS day, ts // 5000 AS wi
  FROM traffic_log_split
),
f AS (
  SELECT *, row_number() OVER (PARTITION BY mid, day ORDER BY ts, seq) = 1 AS uv,
         CASE WHEN sid IS NULL THEN false
              ELSE row_number() OVER (PARTITION BY sid ORDER BY ts, seq) = 1 END AS sv
  FROM p
)
SELECT strftime(make_timestamp(wi * 5000 * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((wi * 5000 + 5000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(make_timestamp(wi * 5000 * 1000) AS DATE) AS cur_date,
       vc, ch, ar, is_new, count(*) FILTER (WHERE uv) AS uv_ct, count(*) FILTER (WHERE sv) AS sv_ct,
       count(*) AS pv_ct, sum(coalesce(dt, 0)) AS dur_sum
FROM f GROUP BY wi, vc, ch, ar, is_new

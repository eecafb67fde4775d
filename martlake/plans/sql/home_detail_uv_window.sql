-- needs: repaired_log, traffic_log_split
WITH f AS (
  SELECT page.page_id AS page_id, ts FROM traffic_log_split
  WHERE page.page_id IN ('home', 'good_detail')
  QUALIFY row_number() OVER (PARTITION BY common.mid, page.page_id, CAST(make_timestamp(ts * 1000) AS DATE)
                             ORDER BY ts, seq) = 1
)
SELECT strftime(make_timestamp((ts // 5000) * 5000 * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp(((ts // 5000) * 5000 + 5000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(make_timestamp((ts // 5000) * 5000 * 1000) AS DATE) AS cur_date,
       count(*) FILTER (WHERE page_id = 'home') AS home_uv_ct,
       count(*) FILTER (WHERE page_id = 'good_detail') AS good_detail_uv_ct
FROM f GROUP BY ts // 5000

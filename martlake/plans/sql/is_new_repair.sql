WITH v AS (
  SELECT DISTINCT ON (seq) * FROM app_log
  WHERE common IS NOT NULL AND ts IS NOT NULL AND common.mid IS NOT NULL AND common.mid <> ''
),
fn AS (
  SELECT common.mid AS mid, min(CAST(make_timestamp(ts * 1000) AS DATE)) AS fday
  FROM v WHERE common.is_new = '1' GROUP BY 1
)
SELECT v.seq, v.common.mid AS mid, v.ts, v.common.is_new AS is_new,
       CASE WHEN v.common.is_new = '1' AND CAST(make_timestamp(v.ts * 1000) AS DATE) <> fn.fday
            THEN '0' ELSE v.common.is_new END AS is_new_fixed
FROM v LEFT JOIN fn ON fn.mid = v.common.mid

-- needs: routed_facts
WITH r AS (
  SELECT epoch(try_strptime(data['create_time'], '%Y-%m-%d %H:%M:%S'))::BIGINT AS t
  FROM routed_facts WHERE sink_table = 'dwd_user_register'
)
SELECT strftime(make_timestamp((t // 5) * 5 * 1000000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp(((t // 5) * 5 + 5) * 1000000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(make_timestamp((t // 5) * 5 * 1000000) AS DATE) AS cur_date,
       count(*) AS register_ct
FROM r WHERE t IS NOT NULL GROUP BY t // 5

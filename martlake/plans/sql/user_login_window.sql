-- needs: login_day_flags
SELECT strftime(make_timestamp((first_ts // 5000) * 5000 * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp(((first_ts // 5000) * 5000 + 5000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(make_timestamp((first_ts // 5000) * 5000 * 1000) AS DATE) AS cur_date,
       count(*) FILTER (WHERE is_return) AS back_ct, count(*) AS uu_ct
FROM login_day_flags GROUP BY first_ts // 5000

-- needs: search_keywords
SELECT strftime(make_timestamp((ts // 5000) * 5000 * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp(((ts // 5000) * 5000 + 5000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       CAST(make_timestamp((ts // 5000) * 5000 * 1000) AS DATE) AS cur_date,
       keyword, count(*) AS keyword_count
FROM search_keywords GROUP BY ts // 5000, keyword

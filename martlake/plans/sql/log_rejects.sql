SELECT DISTINCT seq,
       CASE WHEN common IS NULL THEN 'no_common'
            WHEN common.mid IS NULL OR common.mid = '' THEN 'no_mid'
            ELSE 'no_ts' END AS reason
FROM app_log
WHERE common IS NULL OR common.mid IS NULL OR common.mid = '' OR ts IS NULL

-- needs: traffic_window
SELECT ch, CAST(sum(uv_ct) AS BIGINT) AS uv_ct FROM traffic_window GROUP BY ch
ORDER BY uv_ct DESC, ch ASC NULLS LAST

-- needs: traffic_window
SELECT ch, CAST(sum(sv_ct) AS BIGINT) AS sv_ct FROM traffic_window
WHERE cur_date = DATE '2026-03-10' GROUP BY ch
ORDER BY sv_ct DESC, ch ASC NULLS LAST

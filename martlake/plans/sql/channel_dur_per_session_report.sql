-- needs: traffic_window
SELECT ch, CASE WHEN sum(sv_ct) = 0 THEN NULL ELSE sum(dur_sum)::DOUBLE / sum(sv_ct) END AS dur_per_session
FROM traffic_window WHERE cur_date = DATE '2026-03-10' GROUP BY ch
ORDER BY dur_per_session DESC NULLS LAST, ch ASC NULLS LAST
